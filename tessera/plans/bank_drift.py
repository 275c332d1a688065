"""How far the model features of new bank contacts have moved from those the models learned from."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.bank import CONTACTS_SQL, FEATURES, contacts

MODELS_SINCE = dt.date(2021, 1, 1)


def monthly_drift(df: DataFrame, features: Sequence[str], time: str, since: dt.date) -> DataFrame:
    """Per feature and month from ``since`` on, the largest gap between its distribution function and
    that of all rows before ``since`` (the Kolmogorov-Smirnov distance).

    Rows are first counted by value, so a task compares different values and not rows. ``missing`` rows
    have no value and are left out; without any other value the distance is null.
    """
    month = F.when(F.col(time) >= F.lit(since), F.trunc(time, "month"))  # null for the rows compared with
    long = df.select(month.alias("month_start"), *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        "month_start", list(features), "feature", "value"
    )
    counts = long.groupBy("feature", "month_start", "value").agg(F.count(F.lit(1)).alias("n"))
    months = [r[0] for r in df.select(month.alias("m")).distinct().where("m IS NOT NULL").collect()]  # a calendar
    every = F.explode(F.array(*map(F.lit, months)).cast("array<date>"))
    before = counts.where("month_start IS NULL").select("feature", every.alias("month_start"), "value", F.col("n").alias("old"), F.lit(0).alias("new"))
    after = counts.where("month_start IS NOT NULL").select("feature", "month_start", "value", F.lit(0).alias("old"), F.col("n").alias("new"))
    values = before.unionByName(after).groupBy("feature", "month_start", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    group = Window.partitionBy("feature", "month_start", F.col("value").isNull())
    so_far = group.orderBy("value")

    def share(count: str):
        return F.try_divide(F.sum(count).over(so_far), F.sum(count).over(group))

    gap = F.when(F.col("value").isNotNull(), F.abs(share("old") - share("new")))
    return values.withColumn("gap", gap).groupBy("feature", "month_start").agg(
        F.sum("new").alias("contacts"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("new"))), F.lit(0)).alias("missing"),
        F.max("gap").alias("distance"),
    )


def bank_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the bank model features in every month from 2021 on against the years before."""
    return monthly_drift(contacts(spark, root, "contact_id", "contact_ts", *FEATURES), FEATURES, "contact_ts", MODELS_SINCE)


BANK_FEATURE_DRIFT_SQL = f"""
WITH long AS (
  SELECT feature, value, CASE WHEN contact_ts >= DATE '2021-01-01' THEN date_trunc('month', contact_ts)::DATE END AS month_start
  FROM (SELECT contact_ts, {", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES)} FROM ({CONTACTS_SQL}))
  UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)}))),
months AS (SELECT feature, month_start, count(*) AS contacts, count(*) - count(value) AS missing
           FROM long WHERE month_start IS NOT NULL GROUP BY 1, 2),
sides AS (
  SELECT m.feature, m.month_start, l.value, l.month_start IS NULL AS old
  FROM months m JOIN long l ON l.feature = m.feature AND l.value IS NOT NULL AND (l.month_start IS NULL OR l.month_start = m.month_start)),
gaps AS (
  SELECT feature, month_start, abs(
    count(*) FILTER (old) OVER w / nullif(count(*) FILTER (old) OVER g, 0)
    - count(*) FILTER (NOT old) OVER w / nullif(count(*) FILTER (NOT old) OVER g, 0)) AS gap
  FROM sides WINDOW g AS (PARTITION BY feature, month_start), w AS (PARTITION BY feature, month_start ORDER BY value))
SELECT feature, month_start, contacts, missing, max(gap) AS distance
FROM months LEFT JOIN gaps USING (feature, month_start) GROUP BY ALL
"""
