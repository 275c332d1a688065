"""Flower measurement jobs: cleaning, label and feature indexes, and the species forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import features, supervised
from tessera.operators.cleaning import cast_column, clean_records
from tessera.operators.versions import distinct_copies
from tessera.plans.bank import category_index_sql
from tessera.sources.schemas import FLOWER_SAMPLES
from tessera.sources.tables import read_table

MEASUREMENTS = ["sepalLength", "sepalWidth", "petalLength", "petalWidth"]
# Species codes: versicolor 1, virginica 2, setosa 3; any other text (or null) shares setosa's 3.
SPECIES_CODES = {"Iris-versicolor": 1.0, "Iris-virginica": 2.0, "Iris-setosa": 3.0}
OTHER_SPECIES = 3.0


def raw_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flower_samples", FLOWER_SAMPLES)


def clean(df: DataFrame) -> DataFrame:
    """All-numeric records: null measurements to 0 (NaN kept), species text to its code."""
    return clean_records(
        df, ["sample_id"], MEASUREMENTS, "species", SPECIES_CODES, OTHER_SPECIES, "species_code"
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Rows with no NaN measurement."""
    cond = F.lit(True)
    for c in MEASUREMENTS:
        cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def flower_clean_records(spark: SparkSession, root: str) -> DataFrame:
    """Every raw sample (repeats included) as an all-numeric record."""
    return clean(raw_samples(spark, root))


_CODE_SQL = """CASE WHEN species = 'Iris-versicolor' THEN 1.0
            WHEN species = 'Iris-virginica' THEN 2.0 ELSE 3.0 END"""

FLOWER_CLEAN_RECORDS_SQL = f"""
SELECT sample_id, coalesce(sepalLength, 0.0) AS sepalLength,
       coalesce(sepalWidth, 0.0) AS sepalWidth, coalesce(petalLength, 0.0) AS petalLength,
       coalesce(petalWidth, 0.0) AS petalWidth, CAST({_CODE_SQL} AS DOUBLE) AS species_code
FROM flower_samples
"""


def flower_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Each species code with its row count and its index by falling frequency, ties by label
    text: the numbering a frequency-ordered ``StringIndexer`` gives the classifier's labels.

    One partial aggregate counts the codes; the ranking runs over that result, which holds at
    most one row per code (three by construction).
    """
    coded = clean(raw_samples(spark, root)).select("species_code")
    counts = coded.groupBy("species_code").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("label", F.col("species_code").cast("string"))
    order = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select(
        "species_code",
        "label",
        "rows",
        (F.row_number().over(order) - 1).cast("double").alias("label_index"),
    )


FLOWER_LABEL_INDEX_SQL = f"""
WITH c AS (SELECT CAST({_CODE_SQL} AS DOUBLE) AS species_code FROM flower_samples),
g AS (SELECT species_code, CAST(species_code AS VARCHAR) AS label, count(*) AS rows
      FROM c GROUP BY 1)
SELECT species_code, label, rows,
       CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS DOUBLE) AS label_index
FROM g
"""


def flower_feature_index(spark: SparkSession, root: str) -> DataFrame:
    """Which of the four measurement slots are categorical (at most 4 values) and their order."""
    df = without_nan(clean(raw_samples(spark, root)))
    return features.category_index(df, MEASUREMENTS, 4)


FLOWER_FEATURE_INDEX_SQL = (
    f"WITH cleaned AS ({FLOWER_CLEAN_RECORDS_SQL}), kept AS (SELECT * FROM cleaned"
    " WHERE NOT isnan(sepalLength) AND NOT isnan(sepalWidth) AND NOT isnan(petalLength)"
    " AND NOT isnan(petalWidth))"
    + category_index_sql("kept", MEASUREMENTS).replace("WITH pairs", ", pairs", 1)
)


# --- species forest ----------------------------------------------------------------------

FOREST_TREES = 10
FOREST_SEED = 42


def forest_points(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned samples (repeats kept, NaN rows left out) with the four measurements as the
    feature vector and the species code as the label; never the label among the features."""
    df = without_nan(clean(raw_samples(spark, root)))
    df = cast_column(df, "species_code", "string", out="label_text")
    df = features.assemble_features(df, MEASUREMENTS, label="species_code")
    return df.withColumn(
        "part", features.keyed_part("sample_id", (0.7, 0.3), ("train", "test"), salt="42")
    )


def forest_model(pts: DataFrame):
    """Fit the indexers on all rows and the 10-tree forest on the train part; the fitted
    pipeline also decodes predicted codes back to their label text."""
    label_model = features.index_labels("label_text", "indexedLabel").fit(pts)
    feature_model = features.index_features("features", "indexedFeatures", 4).fit(pts)
    stages = [
        label_model,
        feature_model,
        supervised.random_forest(FOREST_TREES, FOREST_SEED),
        features.decode_labels(label_model.labels, "prediction", "predicted_label"),
    ]
    return features.fit_pipeline(pts.filter(F.col("part") == "train"), stages)


def forest_predictions(pts: DataFrame) -> DataFrame:
    """The test part scored by the forest, with the predicted label text."""
    return supervised.predict(forest_model(pts), pts.filter(F.col("part") == "test"))


def flower_forest_classification(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of both parts, held-out accuracy and test error of the species forest.

    Every cleaned row is scored once; one aggregate then gives both part sizes and the test
    accuracy.
    """
    pts = forest_points(spark, root)
    scored = supervised.predict(forest_model(pts), pts)
    test = F.col("part") == "test"
    hit = (F.col("predicted_label").cast("double") == F.col("species_code")).cast("double")
    stats = scored.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.avg(F.when(test, hit)).alias("accuracy"),
    )
    return stats.withColumn("test_error", 1 - F.col("accuracy"))


def flower_forest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each held-out sample with its cleaned code and the forest's predicted label text."""
    scored = forest_predictions(forest_points(spark, root))
    # Copies of a sample carry the same measurements, so they get the same prediction.
    return distinct_copies(scored, ["sample_id", "species_code", "predicted_label"])


def flower_forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each measurement contributes to the species forest's splits (sums to 1)."""
    model = forest_model(forest_points(spark, root))
    weights = model.stages[2].featureImportances.toArray()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(MEASUREMENTS, weights))]
    return spark.createDataFrame(rows, "slot int, feature string, importance double")
