"""Wholesale customer jobs on six spend columns: a summary, k-means segments, similar customers, and a
model of the sales channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import clustering, explore, features, supervised
from tessera.operators.neighbours import nearest_rows
from tessera.operators.persistence import persisted
from tessera.operators.versions import distinct_copies
from tessera.sources.tables import read_table

SPEND = ["Fresh", "Milk", "Grocery", "Frozen", "Detergents_Paper", "Delicassen"]
SEGMENTS = 3
SEED = 1


def raw_spend(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wholesale_spend")


def points(spark: SparkSession, root: str) -> DataFrame:
    """One unscaled spend vector per customer with all six columns present."""
    cols = ["customer_id", "Channel", "Region", *SPEND]
    df = distinct_copies(raw_spend(spark, root), cols)
    df = features.complete_rows(df, SPEND)
    return features.assemble_features(df, SPEND)


def segment_model(pts: DataFrame):
    return clustering.kmeans(pts, SEGMENTS, seed=SEED)


def wholesale_spend_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each spend column over every row."""
    return explore.describe(raw_spend(spark, root), SPEND)


WHOLESALE_SPEND_DESCRIBE_SQL = f"""
WITH long AS (
  SELECT column_name, v FROM (
    SELECT CAST(Fresh AS DOUBLE) AS Fresh, CAST(Milk AS DOUBLE) AS Milk,
           CAST(Grocery AS DOUBLE) AS Grocery, CAST(Frozen AS DOUBLE) AS Frozen,
           CAST(Detergents_Paper AS DOUBLE) AS Detergents_Paper,
           CAST(Delicassen AS DOUBLE) AS Delicassen FROM wholesale_spend)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN
    (Fresh, Milk, Grocery, Frozen, Detergents_Paper, Delicassen)))
SELECT column_name, count(v) AS n, avg(v) AS mean,
       stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max
FROM long GROUP BY 1
"""


def wholesale_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Three k-means spend segments: size, centre and the within-cluster cost."""
    pts = points(spark, root)
    model = segment_model(pts)
    return clustering.segment_report(model, pts, SPEND)


def wholesale_cluster_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's segment and its distance to the segment centre."""
    pts = points(spark, root)
    model = segment_model(pts)
    scored = clustering.with_distance(
        clustering.assign_clusters(model, pts), clustering.centres_of(model)
    )
    return scored.select("customer_id", "cluster", "distance")


def wholesale_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Customers per channel, region and segment."""
    pts = points(spark, root)
    model = segment_model(pts)
    scored = clustering.assign_clusters(model, pts)
    return scored.groupBy("Channel", "Region", "cluster").agg(F.count(F.lit(1)).alias("n"))


def channel_accuracy(pts: DataFrame) -> DataFrame:
    """Learn the channel from the spend of about 70% of customers and test it on the others.

    One row: the size of both parts, the share of test customers whose channel is predicted right, and
    the share of the test part's most frequent channel, both null without test customers. A channel
    that occurs only in the test part counts as predicted wrong.
    """
    channel = F.col("Channel").cast("string")
    part = features.keyed_part("customer_id", (0.7, 0.3), ("train", "test"), salt="42")
    tagged = pts.select("features", channel.alias("channel"), part.alias("part"))
    test = tagged.where("part = 'test'")
    with persisted(tagged.where("part = 'train'")) as train:
        n_train = train.count()
        labels = features.index_labels("channel").fit(train) if n_train else None
        if labels and len(labels.labels) > 1:
            forest = supervised.random_forest(50, features="features").fit(labels.transform(train))
            decode = features.decode_labels(labels.labels, out="predicted")
            scored = decode.transform(supervised.predict(forest, test))
        else:  # nothing to tell apart
            scored = test.withColumn("predicted", F.lit(labels.labels[0] if labels else None).cast("string"))
    by_channel = scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted").eqNullSafe(F.col("channel"))).alias("hits")
    )
    n_test = F.coalesce(F.sum("n"), F.lit(0))
    return by_channel.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        n_test.alias("n_test"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )


def wholesale_channel_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the channel model, beside the majority share."""
    return channel_accuracy(points(spark, root))


def wholesale_similar_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers whose yearly spend is closest to each customer's, over all six categories."""
    customers = features.complete_rows(distinct_copies(raw_spend(spark, root), ["customer_id", *SPEND]), SPEND)
    return nearest_rows(customers, "customer_id", SPEND).withColumnRenamed("similar", "similar_id").select(
        "customer_id", "rank", "similar_id", "distance"
    )


_SQUARES_SQL = " + ".join(f"(a.{c} - b.{c})::DOUBLE ** 2" for c in SPEND)
WHOLESALE_SIMILAR_CUSTOMERS_SQL = f"""
WITH c AS (SELECT DISTINCT customer_id, {", ".join(SPEND)} FROM wholesale_spend
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SPEND)}),
pairs AS (SELECT a.customer_id, b.customer_id AS similar_id, sqrt({_SQUARES_SQL}) AS distance
          FROM c a JOIN c b ON a.customer_id <> b.customer_id)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, distance
FROM pairs WINDOW w AS (PARTITION BY customer_id ORDER BY distance, similar_id)
QUALIFY row_number() OVER w <= 10
"""
