"""Feature preparation: vectors, label and category indexes, repeatable splits, pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import hash_fraction


def assemble_features(
    df: DataFrame, cols: Sequence[str], out: str = "features", label: str | None = None
) -> DataFrame:
    """Pack numeric columns into one vector column, in the given order.

    A null feature is an error, as in the model code that consumes it; filter first. Passing
    the ``label`` column name guards against a label leaking into its own features.
    """
    if label is not None and label in cols:
        raise ValueError(f"label column {label!r} is among the features")
    assembler = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")
    return assembler.transform(df)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every one of ``cols`` is non-null."""
    return df.dropna(subset=list(cols))


def index_labels(label: str, out: str = "indexedLabel") -> StringIndexer:
    """Numbers labels from 0 by falling frequency, ties by label text; numbers are read as text."""
    return StringIndexer(
        inputCol=label, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="error"
    )


def index_features(col: str = "features", out: str = "indexedFeatures", max_categories: int = 4):
    """Marks vector slots with at most ``max_categories`` distinct values as categorical.

    The fit keeps at most ``max_categories + 1`` values per slot while it scans, so its memory
    is bounded however many distinct values a slot holds.
    """
    return VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories)


def decode_labels(labels: Sequence[str], col: str = "prediction", out: str = "predictedLabel"):
    """Maps predicted indices back to label text."""
    return IndexToString(inputCol=col, outputCol=out, labels=list(labels))


def category_index(df: DataFrame, cols: Sequence[str], max_categories: int = 4) -> DataFrame:
    """Per slot: distinct value count, whether it is categorical, and its category order.

    Slots are the ``cols`` in order. A categorical slot (at most ``max_categories`` distinct
    values) lists its values in index order: 0.0 first when present, the rest ascending.

    Distinct (slot, value) pairs are formed with partial aggregation before the shuffle; only
    slots already known to be small have their values gathered, so a slot with millions of
    distinct values is counted but never collected.
    """
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("slot"), F.col(c).cast("double").alias("value"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("p")
    ).select("p.slot", "p.value")
    pairs = pairs.filter(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
    small = counts.filter(F.col("distinct_values") <= max_categories).select("slot")
    # One row per slot at most: a proven bound, so the broadcast is safe at any scale.
    cats = (
        pairs.join(F.broadcast(small), "slot")
        .groupBy("slot")
        .agg(F.array_sort(F.collect_list("value")).alias("vals"))
    )
    ordered = F.concat(
        F.filter("vals", lambda x: x == 0.0), F.filter("vals", lambda x: x != 0.0)
    )
    names = F.array(*[F.lit(c) for c in cols])
    slots = df.sparkSession.range(len(cols)).select(F.col("id").cast("int").alias("slot"))
    return (
        slots.join(counts, "slot", "left")
        .join(cats, "slot", "left")
        .select(
            "slot",
            F.element_at(names, F.col("slot") + 1).alias("feature"),
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
            (F.coalesce(F.col("distinct_values"), F.lit(0)) <= max_categories).alias("categorical"),
            F.when(F.col("vals").isNotNull(), ordered).alias("category_values"),
        )
    )


def keyed_part(
    key: str | Column, weights: Sequence[float] = (0.7, 0.3), names=("train", "test"), salt="42"
) -> Column:
    """The part a key belongs to under a repeatable weighted hash split (see ``hash_fraction``)."""
    bucket = hash_fraction(key, salt)
    total = float(sum(weights))
    expr = None
    upper = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        upper += w / total
        cond = bucket < F.lit(int(round(upper * 10000)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.3),
    seed: int | str = 42,
    key: str | None = None,
) -> list[DataFrame]:
    """Disjoint parts covering ``df``.

    With ``key`` the split hashes the key with ``seed``, so it is the same whatever the partitioning and
    copies of a key share a part; without it, ``randomSplit`` with ``seed`` (which can change
    with the partitioning).
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"p{i}" for i in range(len(weights))]
    part = keyed_part(key, weights, names, salt=str(seed))
    tagged = df.withColumn("__part", part)
    return [tagged.filter(F.col("__part") == n).drop("__part") for n in names]


def fit_pipeline(train: DataFrame, stages: Sequence) -> PipelineModel:
    """Chain transformers and estimators and fit them as one model."""
    return Pipeline(stages=list(stages)).fit(train)
