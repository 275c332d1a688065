"""What wins a bank client: rounds of calls, the time it takes, and who says yes.

Contacts are first reduced inside their tasks to a row for each client and day, or for each client. The
placeholder client with a tenth of all contacts then has as many rows as the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.patterns import frequent_patterns
from tessera.plans.bank import CONTACTS_SQL, contacts

ATTRIBUTES = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome"]


def call_rounds(calls: DataFrame, quiet_hours: int = 720) -> DataFrame:
    """Group each client's calls into rounds, parted by at least ``quiet_hours`` without a call.

    ``calls`` has one row per contact. Rounds count from 1. A call's day can't hold a break of a day or
    more, so breaks are looked for between the days.
    """
    if quiet_hours < 24:
        raise ValueError("breaks shorter than a day can lie within a day")
    yes = F.coalesce(F.col("y") == "yes", F.lit(False))
    daily = calls.groupBy("client_id", F.to_date("contact_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.min("contact_ts").alias("first_call"),
        F.max("contact_ts").alias("last_call"), F.count_if(yes).alias("yes_count"),
    )
    days = Window.partitionBy("client_id").orderBy("day")
    starts = F.col("first_call") >= F.lag("last_call").over(days) + F.expr(f"INTERVAL {quiet_hours} HOURS")
    begun = daily.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
    rounds = begun.withColumn("round", F.sum("starts").over(days).cast("int"))
    return rounds.groupBy("client_id", "round").agg(
        F.sum("calls").alias("calls"), F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"), F.sum("yes_count").alias("yes_count"),
    )


def bank_call_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Rounds of calls to each client, parted by 30 quiet days."""
    return call_rounds(contacts(spark, root, "contact_id", "client_id", "contact_ts", "y"))


BANK_CALL_ROUNDS_SQL = f"""
WITH c AS ({CONTACTS_SQL}),
starts AS (
  SELECT *, coalesce(contact_ts >= lag(contact_ts) OVER w + INTERVAL 720 HOURS, true) AS begins
  FROM c WINDOW w AS (PARTITION BY client_id ORDER BY contact_ts)),
rounds AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY client_id ORDER BY contact_ts, contact_id
                                               ROWS UNBOUNDED PRECEDING) AS round FROM starts)
SELECT client_id, CAST(round AS INTEGER) AS round, count(*) AS calls, min(contact_ts) AS first_call,
       max(contact_ts) AS last_call, count(*) FILTER (y = 'yes') AS yes_count
FROM rounds GROUP BY 1, 2
"""


def time_to_yes(calls: DataFrame) -> DataFrame:
    """The share of clients not yet won, by days since their first call.

    This is the product-limit estimate: a client without a yes counts as open until its latest call and
    then leaves the clients at risk, so short histories don't look like refusals. One row for each day
    on which a client was won or left.
    """
    yes = F.min(F.when(F.col("y") == "yes", F.col("contact_ts")))
    clients = calls.groupBy("client_id").agg(
        F.min("contact_ts").alias("first"), yes.alias("yes"), F.max("contact_ts").alias("last")
    )
    daily = clients.groupBy(F.date_diff(F.coalesce("yes", "last"), "first").alias("day")).agg(
        F.count("yes").alias("won"), F.count_if(F.col("yes").isNull()).alias("left_open")
    )
    # One row for each day of the calendar at most.
    later = Window.orderBy(F.desc("day"))
    at_risk = daily.withColumn("at_risk", F.sum(F.col("won") + F.col("left_open")).over(later))
    share = F.product(1 - F.col("won") / F.col("at_risk")).over(Window.orderBy("day"))
    return at_risk.select("day", "at_risk", "won", "left_open", share.alias("share_open"))


def bank_time_to_yes(spark: SparkSession, root: str) -> DataFrame:
    """How long it takes to win a bank client."""
    return time_to_yes(contacts(spark, root, "client_id", "contact_ts", "y"))


BANK_TIME_TO_YES_SQL = """
WITH clients AS (
  SELECT min(contact_ts) AS first, min(contact_ts) FILTER (y = 'yes') AS yes, max(contact_ts) AS last
  FROM bank_contacts GROUP BY client_id),
days AS (
  SELECT CAST(date_diff('day', CAST(first AS DATE), CAST(coalesce(yes, last) AS DATE)) AS INTEGER) AS day,
         count(yes) AS won, count(*) - count(yes) AS left_open
  FROM clients GROUP BY 1),
risk AS (SELECT *, CAST(sum(won + left_open) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT day, at_risk, won, left_open, product(1 - won / at_risk) OVER (ORDER BY day) AS share_open FROM risk
"""


def bank_attribute_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of client and call attributes, and whether each subscribes more than its parts.

    Only contacts with an exact yes or no count. Values are compared in lower case without spaces around
    them; blank ones belong to no combination.
    """
    decided = contacts(spark, root, "contact_id", "y", *ATTRIBUTES).where(F.col("y").isin("yes", "no"))
    texts = {a: F.nullif(F.lower(F.trim(a)), F.lit("")) for a in ATTRIBUTES}
    found = frequent_patterns(decided.withColumns(texts), ATTRIBUTES, F.col("y") == "yes")
    return found.withColumnsRenamed({"rows": "contacts", "hits": "yes_count", "rate": "yes_rate"})


_PART_SQL = ", ".join(f"'{a}=' || {a}" for a in ATTRIBUTES)
_WITHOUT_SQL = " UNION ALL ".join(
    f"SELECT p.code, q.rate FROM p JOIN p q ON p.{a} IS NOT NULL AND q.code = concat_ws('; ', "
    + ", ".join(f"'{b}=' || p.{b}" for b in ATTRIBUTES if b != a) + ")"
    for a in ATTRIBUTES
)
BANK_ATTRIBUTE_PATTERNS_SQL = f"""
WITH c AS (
  SELECT y, {", ".join(f"nullif(lower(trim({a})), '') AS {a}" for a in ATTRIBUTES)}
  FROM ({CONTACTS_SQL}) WHERE y IN ('yes', 'no')),
p AS (
  SELECT concat_ws('; ', {_PART_SQL}) AS code, {", ".join(ATTRIBUTES)}, count(*) AS n,
         count(*) FILTER (y = 'yes') AS hits, count(*) FILTER (y = 'yes') / count(*) AS rate
  FROM c GROUP BY CUBE ({", ".join(ATTRIBUTES)})
  HAVING {" AND ".join(f"(GROUPING({a}) = 1 OR {a} IS NOT NULL)" for a in ATTRIBUTES)}
     AND count(*) * 100 >= (SELECT count(*) FROM c)),
best AS (SELECT code, max(rate) AS best FROM ({_WITHOUT_SQL}) WHERE code LIKE '%; %' GROUP BY 1)
SELECT code AS pattern, CAST(length(code) - length(replace(code, ';', '')) + 1 AS INTEGER) AS size,
       n AS contacts, hits AS yes_count, rate AS yes_rate, rate - best AS gain
FROM p JOIN best USING (code)
"""
