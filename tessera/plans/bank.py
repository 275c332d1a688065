"""Bank campaign jobs: recoding, validation, feature preparation and the keyed split.

Contacts may be sent more than once; rows equal in ``contact_id`` are copies, so every job works
on one row per contact. The de-duplication shuffles on ``contact_id`` with a partial aggregate
before the exchange. One placeholder client holds a tenth of all rows, so rows meet by
``client_id`` only in partial aggregates and in a join whose skewed side can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import explore, features
from tessera.operators.cleaning import binarize_label, quarantine_split, recode_values, rename_column
from tessera.operators.versions import distinct_copies
from tessera.session import work_dir
from tessera.sources.tables import read_table, write_table

FEATURES = ["balance", "day", "duration", "pdays", "previous"]
OUTCOME_CODES = {"yes": 1, "no": 2}


def raw_contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_contacts")


def contacts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per contact, restricted to ``columns`` (all when none are named).

    Rows equal in ``contact_id`` are copies, so distinct rows of the needed columns are the
    contacts, and only those columns are read.
    """
    return distinct_copies(raw_contacts(spark, root), list(columns) or None)


def split_part(key: str = "contact_id") -> Column:
    """'train' for about 70% of contacts, 'test' for the rest, by a hash of the id alone."""
    return features.keyed_part(key, (0.7, 0.3), ("train", "test"), salt="42")


def labelled_points(df: DataFrame, yes: float = 1.0, no: float = 2.0) -> DataFrame:
    """Contacts with an exact 'yes' or 'no' outcome and all five features present, with a
    numeric ``label`` (``yes`` / ``no`` codes)."""
    y = F.col("y")
    label = F.when(y == "yes", F.lit(yes)).when(y == "no", F.lit(no))
    return features.complete_rows(df, FEATURES).withColumn("label", label).filter(
        F.col("label").isNotNull()
    )


# Distinct contacts in SQL, shared by the SQL statements of the same answers below.
CONTACTS_SQL = "SELECT DISTINCT ON (contact_id) * FROM bank_contacts"

_RECODE_SQL = """CASE WHEN y = 'yes' THEN 1 WHEN y = 'no' THEN 2
         WHEN regexp_full_match(y, '\\s*[+-]?[0-9]+\\s*')
           THEN TRY_CAST(trim(regexp_extract(y, '[+-]?[0-9]+')) AS INTEGER) END"""


def bank_outcome_recode(spark: SparkSession, root: str) -> DataFrame:
    """Outcome text recoded: yes to 1, no to 2, an integer literal to its value, else null."""
    df = contacts(spark, root, "contact_id", "y")
    return recode_values(df, "y", OUTCOME_CODES, out="y_code")


BANK_OUTCOME_RECODE_SQL = f"""
WITH c AS ({CONTACTS_SQL})
SELECT contact_id, y, {_RECODE_SQL} AS y_code FROM c
"""


def bank_svm_labels(spark: SparkSession, root: str) -> DataFrame:
    """The recoded outcome renamed to ``label`` with codes 1 and 2 mapped to 0 and 1."""
    df = recode_values(contacts(spark, root, "contact_id", "y"), "y", OUTCOME_CODES)
    return binarize_label(rename_column(df, "y", "label"), "label", 1, 2)


BANK_SVM_LABELS_SQL = f"""
WITH c AS ({CONTACTS_SQL}), r AS (SELECT contact_id, {_RECODE_SQL} AS code FROM c)
SELECT contact_id, CASE WHEN code = 1 THEN 0 WHEN code = 2 THEN 1 ELSE code END AS label FROM r
"""


def bank_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five model features of each complete contact as one ordered vector."""
    from pyspark.ml.functions import vector_to_array

    df = features.complete_rows(contacts(spark, root, "contact_id", *FEATURES), FEATURES)
    packed = features.assemble_features(df, FEATURES)
    return packed.select("contact_id", vector_to_array("features").alias("features"))


BANK_FEATURE_VECTORS_SQL = f"""
WITH c AS ({CONTACTS_SQL})
SELECT contact_id, [CAST(balance AS DOUBLE), CAST(day AS DOUBLE), CAST(duration AS DOUBLE),
                    CAST(pdays AS DOUBLE), CAST(previous AS DOUBLE)] AS features
FROM c WHERE balance IS NOT NULL AND day IS NOT NULL AND duration IS NOT NULL
         AND pdays IS NOT NULL AND previous IS NOT NULL
"""


def bank_feature_index(spark: SparkSession, root: str) -> DataFrame:
    """Which of the five feature slots are categorical (at most 4 values) and their order."""
    df = features.complete_rows(raw_contacts(spark, root).select(*FEATURES), FEATURES)
    return features.category_index(df, FEATURES, 4)


def category_index_sql(table: str, cols: list[str]) -> str:
    parts = []
    for i, c in enumerate(cols):
        parts.append(
            f"SELECT {i} AS slot, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM {table}"
        )
    pairs = " UNION ALL ".join(parts)
    return f"""
WITH pairs AS ({pairs}),
d AS (SELECT slot, feature, count(DISTINCT v) AS n,
             list_sort(list_distinct(list(v))) AS vals FROM pairs GROUP BY 1, 2)
SELECT CAST(slot AS INTEGER) AS slot, feature, CAST(n AS BIGINT) AS distinct_values,
       n <= 4 AS categorical,
       CASE WHEN n <= 4 THEN list_concat(list_filter(vals, lambda x: x = 0),
                                         list_filter(vals, lambda x: x <> 0)) END
         AS category_values
FROM d
"""


BANK_FEATURE_INDEX_SQL = (
    "WITH complete AS (SELECT * FROM bank_contacts WHERE balance IS NOT NULL AND day IS NOT NULL"
    " AND duration IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL)"
    + category_index_sql("complete", FEATURES).replace("WITH pairs", ", pairs", 1)
)


def bank_keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Every contact's part, 'train' or 'test', by a repeatable 70/30 hash of its id."""
    return contacts(spark, root, "contact_id").select("contact_id", split_part().alias("part"))


BANK_KEYED_SPLIT_SQL = """
SELECT DISTINCT contact_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(contact_id AS VARCHAR)), 1, 8))::BIGINT
                 % 10000 < 7000 THEN 'train' ELSE 'test' END AS part
FROM bank_contacts
"""


def dedupe_bank_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each contact once, all columns unchanged, written as a table; returns the stored table."""
    return write_table(contacts(spark, root), work_dir(spark, "dedupe_bank_contacts"))


DEDUPE_BANK_CONTACTS_SQL = CONTACTS_SQL


def bank_contacts_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every number and text column over all rows, repeats included."""
    return explore.describe(read_table(spark, root, "bank_contacts"))


def client_history(contacts: DataFrame) -> DataFrame:
    """Per client, the calls, their span, and how many it took until the first 'yes'.

    ``contacts`` holds each contact once. The calls up to the first 'yes' are counted against each
    client's own first 'yes', which is joined back by client; only the aggregates need a client's
    rows together, and those are reduced before the shuffle.
    """
    yes = F.when(F.col("y") == "yes", F.col("contact_ts"))
    clients = contacts.groupBy("client_id").agg(
        F.count("*").alias("contacts"),
        F.min("contact_ts").alias("first_call"),
        F.max("contact_ts").alias("last_call"),
        F.count(yes).alias("yes_count"),
        F.min(yes).alias("first_yes"),
    )
    won = clients.where("first_yes IS NOT NULL").select("client_id", "first_yes")
    calls = contacts.join(won, "client_id").where("contact_ts <= first_yes")
    calls = calls.groupBy("client_id").agg(F.count("*").alias("calls_to_yes"))
    return clients.join(calls, "client_id", "left")


def bank_client_history(spark: SparkSession, root: str) -> DataFrame:
    """Call history of every client."""
    return client_history(contacts(spark, root, "contact_id", "client_id", "contact_ts", "y"))


BANK_CLIENT_HISTORY_SQL = f"""
WITH c AS ({CONTACTS_SQL}),
f AS (SELECT *, min(contact_ts) FILTER (y = 'yes') OVER (PARTITION BY client_id) AS won FROM c)
SELECT client_id, count(*) AS contacts, min(contact_ts) AS first_call, max(contact_ts) AS last_call,
       count(*) FILTER (y = 'yes') AS yes_count, min(won) AS first_yes,
       CASE WHEN min(won) IS NOT NULL THEN count(*) FILTER (contact_ts <= won) END AS calls_to_yes
FROM f GROUP BY 1
"""


def contact_problems() -> Column:
    """'bad_outcome' unless y is exactly 'yes' or 'no'; else 'missing_feature' when a model
    feature is null; null for a usable contact."""
    y = F.col("y")
    missing = F.lit(False)
    for c in FEATURES:
        missing = missing | F.col(c).isNull()
    good_y = y.isNotNull() & y.isin("yes", "no")
    return F.when(~good_y, F.lit("bad_outcome")).when(missing, F.lit("missing_feature"))


def validate_bank_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined contacts with their reason; usable ones go to the clean table."""
    path = work_dir(spark, "validate_bank_contacts")
    _, quarantine = quarantine_split(contacts(spark, root), contact_problems(), path)
    return quarantine.select("contact_id", "reason")


VALIDATE_BANK_CONTACTS_SQL = f"""
WITH c AS ({CONTACTS_SQL}),
r AS (SELECT contact_id,
        CASE WHEN y IS NULL OR y NOT IN ('yes', 'no') THEN 'bad_outcome'
             WHEN balance IS NULL OR day IS NULL OR duration IS NULL OR pdays IS NULL
                  OR previous IS NULL THEN 'missing_feature' END AS reason FROM c)
SELECT contact_id, reason FROM r WHERE reason IS NOT NULL
"""
