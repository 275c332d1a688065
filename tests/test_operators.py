"""Single operators on small rows built here, including nulls, NaN and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tessera.operators import cleaning, explore, features
from tessera.operators.persistence import persisted


def test_cleaning_operators(spark):
    df = spark.createDataFrame(
        [(1, None, "yes", "1"), (2, float("nan"), "no", "1.7"), (3, 2.5, "maybe", "x")],
        "id int, v double, y string, t string",
    )
    rows = {
        r.id: r
        for r in cleaning.fill_nulls(df, ["v"]).transform(
            lambda d: cleaning.recode_values(d, "y", {"yes": 1, "no": 2}, out="code")
        ).transform(lambda d: cleaning.cast_column(d, "t", "int", out="ti")).collect()
    }
    assert rows[1].v == 0.0 and rows[2].v != rows[2].v and rows[3].v == 2.5
    assert [rows[i].code for i in (1, 2, 3)] == [1, 2, None]
    assert [rows[i].ti for i in (1, 2, 3)] == [1, None, None]
    enc = cleaning.encode_category(df, "y", {"yes": 1.0, "no": 2.0}, default=3.0, out="c")
    assert sorted(r.c for r in enc.collect()) == [1.0, 2.0, 3.0]
    codes = spark.createDataFrame([(1,), (2,), (5,), (None,)], "label int")
    out = [r.label for r in cleaning.binarize_label(codes, "label").collect()]
    assert out == [0, 1, 5, None]
    assert cleaning.rename_column(codes, "label", "y").columns == ["y"]


def test_explore_operators(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("b", d(2012, 1, 3), 5.0, 10), ("a", d(2012, 1, 3), None, 0), ("a", d(2013, 1, 4), 7.0, None), (None, d(2013, 2, 1), 1.0, 3)],
        "k string, Date date, High double, Volume bigint",
    )
    assert explore.first_columns(df, 2).columns == ["k", "Date"]
    assert explore.project(df, ["High"]).columns == ["High"]
    assert [r.k for r in explore.sort_rows(df, ["k", "Date"]).collect()] == [None, "a", "a", "b"]
    assert [r.k for r in explore.preview(df, 2, order_by=["k"]).collect()] == [None, "a"]
    mm = explore.min_max(df, "Volume").first()
    assert (mm.min_volume, mm.max_volume) == (0, 10)
    assert explore.count_where(df, F.col("High") > 4).first().n == 2
    gm = {r.k: r.max_high for r in explore.group_max(df, ["k"], "High").collect()}
    assert gm == {"a": 7.0, "b": 5.0, None: 1.0}
    ym = {r.year: r.max_high for r in explore.yearly_max(df, "Date", "High").collect()}
    assert ym == {2012: 5.0, 2013: 7.0}
    assert explore.filter_rows(df, "High > 4").count() == 2
    prof = {r.column_name: r.non_null for r in explore.schema_profile(df).collect()}
    assert prof == {"k": 3, "Date": 4, "High": 3, "Volume": 3}


def test_random_split_is_disjoint_and_covering(spark):
    df = spark.range(1000)
    a, b = features.train_test_split(df, (0.7, 0.3), seed=1234)
    assert a.count() + b.count() == 1000 and a.join(b, "id").count() == 0


def test_describe_covers_decimals_and_text_at_full_precision(spark):
    rows = [(123456789012.345, Decimal("1.50"), "b"), (1e-300, Decimal("2.50"), "A"), (None, None, None)]
    df = spark.createDataFrame(rows, "x double, d decimal(10,2), t string")
    got = {r.column_name: r for r in explore.describe(df).collect()}
    assert got["x"].mean == 123456789012.345 / 2 and got["x"].n == 2
    assert (got["d"].mean, got["d"].min, got["d"].max) == (2.0, "1.50", "2.50")
    assert (got["t"].n, got["t"].mean, got["t"].min, got["t"].max) == (2, None, "A", "b")


def test_equal_inputs_share_one_kept_copy_until_the_last_user_ends(spark):
    def kept(df):
        return df.storageLevel.useMemory

    one, other = (spark.range(100).selectExpr("id * 3 AS x") for _ in range(2))
    with persisted(one):
        with persisted(other):
            assert kept(one)
        assert kept(one)
    assert not kept(one)
    first, second = persisted(one), persisted(other)
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)  # as when the thread that came first is done first
    assert kept(other)
    second.__exit__(None, None, None)
    assert not kept(other)
    by_caller = one.persist()
    with persisted(other):
        pass
    assert kept(by_caller)
    by_caller.unpersist()


def test_category_order_puts_zero_first(spark):
    # Slots with at most four values are categories; the rest stay numbers.
    rows = [(Vectors.dense([v, float(i)]),) for i, v in enumerate([3.0, 0.0, -1.0, 7.0, 0.0, 3.0])]
    points = spark.createDataFrame(rows, ["features"])
    model = features.index_features("features", "indexed", 4).fit(points)
    assert model.categoryMaps[0] == {0.0: 0, -1.0: 1, 3.0: 2, 7.0: 3} and 1 not in model.categoryMaps


def _made_up_points(spark, n=6000):
    """Points with no gaps between them, so that clusters have borders."""
    x = [F.rand(seed=i) * F.lit(10.0 ** (i + 1)) for i in range(3)]
    return features.assemble_features(spark.range(n).select(*[c.alias(f"x{i}") for i, c in enumerate(x)]), ["x0", "x1", "x2"])
