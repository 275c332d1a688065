"""Flower cleaning and indexes, the species forest, and the wholesale spend summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import flowers, wholesale
from tests.conftest import assert_matches_sql, table_dirs

CASES = [
    (flowers.flower_clean_records, flowers.FLOWER_CLEAN_RECORDS_SQL),
    (flowers.flower_label_index, flowers.FLOWER_LABEL_INDEX_SQL),
    (flowers.flower_feature_index, flowers.FLOWER_FEATURE_INDEX_SQL),
    (wholesale.wholesale_spend_describe, wholesale.WHOLESALE_SPEND_DESCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for root in table_dirs(data_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_cleaning_keeps_nan_and_codes_exactly(spark):
    # Made-up samples: nulls, NaN and badly written species on purpose.
    rows = [
        (1, None, float("nan"), 1.0, 0.2, "Iris-versicolor"),
        (2, 5.0, 3.0, 1.0, 0.2, " Iris-virginica"),
        (3, 5.0, 3.0, 1.0, 0.2, None),
        (4, 5.0, 3.0, 1.0, 0.2, "iris-setosa"),
        (5, 5.0, 3.0, 1.0, 0.2, "Iris-virginica"),
    ]
    schema = "sample_id bigint, sepalLength double, sepalWidth double, petalLength double, petalWidth double, species string"
    out = {r.sample_id: r for r in flowers.clean(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].sepalLength == 0.0 and out[1].sepalWidth != out[1].sepalWidth
    assert [out[i].species_code for i in range(1, 6)] == [1.0, 3.0, 3.0, 3.0, 2.0]


def test_forest_accuracy_bound(spark, medium):
    row = flowers.flower_forest_classification(spark, medium).first()
    total = row.n_train + row.n_test
    assert 0.25 <= row.n_test / total <= 0.35
    assert row.accuracy >= 0.88
    assert row.test_error == pytest.approx(1 - row.accuracy)


def test_forest_predictions_one_per_sample(spark, medium):
    pred = flowers.flower_forest_predictions(spark, medium)
    rows = pred.collect()
    assert len(rows) == len({r.sample_id for r in rows})
    right = sum(1 for r in rows if r.predicted_label == str(r.species_code))
    assert right / len(rows) >= 0.88


def test_forest_importance_favours_petals(spark, medium):
    rows = {r.feature: r.importance for r in flowers.flower_forest_feature_importance(spark, medium).collect()}
    assert sum(rows.values()) == pytest.approx(1.0)
    assert rows["petalLength"] + rows["petalWidth"] > rows["sepalLength"] + rows["sepalWidth"]


def test_label_index_agrees_with_string_indexer(spark, small):
    from tessera.operators import features

    coded = flowers.clean(flowers.raw_samples(spark, small)).select(
        F.col("species_code").cast("string").alias("label")
    )
    labels = features.index_labels("label", "i").fit(coded).labels
    got = sorted((r.label_index, r.label) for r in flowers.flower_label_index(spark, small).collect())
    assert [label for _, label in got] == list(labels)
