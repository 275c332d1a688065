"""The nearest rows against a search through all pairs, on made-up points with copies and outliers."""

from __future__ import annotations

import math
import os
import random

import pytest

from tessera.operators import neighbours
from tessera.plans import wholesale
from tests.conftest import assert_matches_sql, table_dirs


@pytest.mark.parametrize("cell", [2000, 15])
def test_nearest_rows_match_all_pairs(spark, cell, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL", cell)
    monkeypatch.setattr(neighbours, "_CHUNK", 40)
    r = random.Random(6)
    points = [(r.gauss(0, 1) * 10 ** (i % 3), float(r.randrange(9))) for i in range(300)]
    points += [(1.0, 1.0)] * 60 + [(2.0, 2.0)] * 3 + [(1e6, -1e6), (5e5, 3.0)]
    r.shuffle(points)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, a double, b double").repartition(3)
    found = sorted(map(tuple, neighbours.nearest_rows(df, "id", ["a", "b"], 5).collect()))
    expected = []
    for i, p in enumerate(points):
        others = sorted((math.sqrt((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2), j) for j, q in enumerate(points) if j != i)
        expected += [(i, rank, j, d) for rank, (d, j) in enumerate(others[:5], 1)]
    assert found == expected
    few = df.where("id < 3")
    assert neighbours.nearest_rows(few, "id", ["a", "b"], 5).count() == 6
    assert neighbours.nearest_rows(df.limit(0), "id", ["a", "b"]).count() == 0


def test_similar_customers_match_sql(spark, data_root):
    for root in [*table_dirs(data_root), os.path.join(data_root, "sf0.01")]:
        assert_matches_sql(wholesale.wholesale_similar_customers(spark, root), root, wholesale.WHOLESALE_SIMILAR_CUSTOMERS_SQL)
