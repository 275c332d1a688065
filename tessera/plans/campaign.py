"""Campaign planning: which clients and calls subscribe, and whom to call next."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.persistence import persisted
from tessera.operators.ranking import equal_groups
from tessera.plans.bank import CONTACTS_SQL, contacts
from tessera.session import work_dir
from tessera.sources.tables import write_table

ATTRIBUTES = [
    "job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome",
]
# Numbers known before a call is made; its duration is not.
NUMBERS = ["age", "balance", "day", "campaign", "pdays", "previous"]
SCORED_FROM = "2021-01-01"


def plain_text(name: str) -> Column:
    """A category in lower case without outer spaces; null when nothing is left."""
    text = F.lower(F.trim(F.col(name)))
    return F.when(text != "", text)


def response_rates(df: DataFrame, attributes: list[str]) -> DataFrame:
    """Per attribute and value: contacts, exact yes and no outcomes, the yes rate, and its ratio to
    the rate over all contacts (``lift``).

    One pass turns each contact into a row for each attribute, and these are counted before the
    shuffle. The overall rate is the sum over any one attribute's values.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), plain_text(a).alias("value")) for a in attributes])
    )
    counts = (
        df.select("y", pairs.alias("pair"))
        .groupBy("pair.attribute", "pair.value")
        .agg(
            F.count(F.lit(1)).alias("contacts"),
            F.count(F.when(F.col("y") == "yes", 1)).alias("yes_count"),
            F.count(F.when(F.col("y") == "no", 1)).alias("no_count"),
        )
    )

    def rate(yes: str, no: str) -> Column:
        return F.try_divide(F.expr(yes).cast("double"), F.expr(f"{yes} + {no}"))

    overall = rate(
        "sum(yes_count) OVER (PARTITION BY attribute)", "sum(no_count) OVER (PARTITION BY attribute)"
    )
    return counts.withColumn("yes_rate", rate("yes_count", "no_count")).withColumn(
        "lift", F.try_divide("yes_rate", overall)
    )


def bank_campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """Response rate for every value of each categorical column of the bank contacts."""
    return response_rates(contacts(spark, root, "contact_id", "y", *ATTRIBUTES), ATTRIBUTES)


_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, nullif(lower(trim({a})), '') AS value, y FROM c" for a in ATTRIBUTES
)
BANK_CAMPAIGN_REPORT_SQL = f"""
WITH c AS ({CONTACTS_SQL}), pairs AS ({_PAIRS_SQL}),
o AS (SELECT count(*) FILTER (y = 'yes') / nullif(count(*) FILTER (y IN ('yes', 'no')), 0) AS rate FROM c),
g AS (SELECT attribute, value, count(*) AS contacts, count(*) FILTER (y = 'yes') AS yes_count,
             count(*) FILTER (y = 'no') AS no_count FROM pairs GROUP BY 1, 2)
SELECT g.*, yes_count / nullif(yes_count + no_count, 0) AS yes_rate,
       yes_count / nullif(yes_count + no_count, 0) / nullif((SELECT rate FROM o), 0) AS lift
FROM g
"""


def response_model() -> Pipeline:
    """Logistic regression on the categories and on tenths of each number.

    Tenths let the chance rise and fall along a number, as it does with age. A missing or new value
    has a slot of its own.
    """
    texts = [f"{c}_text" for c in ATTRIBUTES]
    slots = [f"{c}_slot" for c in ATTRIBUTES + NUMBERS]
    n = len(ATTRIBUTES)
    return Pipeline(
        stages=[
            StringIndexer(inputCols=texts, outputCols=slots[:n], handleInvalid="keep"),
            QuantileDiscretizer(
                inputCols=[f"{c}_number" for c in NUMBERS], outputCols=slots[n:], numBuckets=10,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=slots, outputCols=[f"{s}s" for s in slots], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{s}s" for s in slots], outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50),
        ]
    )


def known_before_call(*others: str) -> list[Column]:
    """The model's inputs, complete: missing text as a space, which no value is, and missing numbers as NaN."""
    texts = [F.coalesce(plain_text(c), F.lit(" ")).alias(f"{c}_text") for c in ATTRIBUTES]
    numbers = [
        F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"{c}_number") for c in NUMBERS
    ]
    return [F.col(c) for c in others] + texts + numbers


def score_campaign(past: DataFrame, planned: DataFrame, path: str) -> DataFrame:
    """Learn from ``past`` contacts who says yes, and rank the ``planned`` ones by that chance.

    Saves the fitted model (``path``/model), scores with the model read back, and writes the table
    of scores (``path``/scores), which it returns: contact_id, probability, and decile, 1 for the
    most likely tenth. Past contacts without an exact yes or no are passed over; with none left
    there is nothing to learn from, which raises ``ValueError``.
    """
    label = F.when(F.col("y") == "yes", 1.0).when(F.col("y") == "no", 0.0)
    decided = past.withColumn("label", label).where("label IS NOT NULL")
    with persisted(decided.select(*known_before_call("label"))) as train:
        if train.isEmpty():
            raise ValueError("no past contact has an exact yes or no outcome")
        response_model().fit(train).write().overwrite().save(f"{path}/model")
    model = PipelineModel.load(f"{path}/model")
    scored = model.transform(planned.select(*known_before_call("contact_id"))).select(
        "contact_id", vector_to_array("probability")[1].alias("probability")
    )
    scored = write_table(scored, f"{path}/unranked")  # ranking reads its input twice
    order = [F.col("probability").desc(), F.col("contact_id")]
    return write_table(equal_groups(scored, order, 10, f"{path}/ranked", "decile"), f"{path}/scores")


def bank_campaign_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Contacts from 2021 on, ranked by a model of the calls before."""
    known = ["contact_id", "contact_ts", *ATTRIBUTES, *NUMBERS]
    start = F.lit(SCORED_FROM).cast("timestamp_ntz")
    past = contacts(spark, root, *known, "y").where(F.col("contact_ts") < start)
    planned = contacts(spark, root, *known).where(F.col("contact_ts") >= start)
    return score_campaign(past, planned, work_dir(spark, "bank_campaign_scoring"))
