"""List exercises: SQL comparisons, brute-force checks and the exercises' own literal cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import tail_sum, total_of
from tessera.operators import sequences
from tessera.plans import lists
from tests.conftest import assert_matches_sql, table_dirs

CASES = [
    (lists.triple_membership, lists.TRIPLE_MEMBERSHIP_SQL),
    (lists.triple_absence, lists.TRIPLE_ABSENCE_SQL),
    (lists.even_values, lists.EVEN_VALUES_SQL),
    (lists.even_list_elements, lists.EVEN_LIST_ELEMENTS_SQL),
    (lists.list_totals, lists.LIST_TOTALS_SQL),
    (lists.tail_sum_match, lists.TAIL_SUM_MATCH_SQL),
    (lists.list_exercises, lists.LIST_EXERCISES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql):
    for root in table_dirs(data_root):
        assert_matches_sql(job(spark, root), root, sql)


def test_membership_and_absence_cover_every_row(spark, data_root):
    for root in table_dirs(data_root):
        ids_in = {r.list_id for r in lists.triple_membership(spark, root).collect()}
        ids_out = {r.list_id for r in lists.triple_absence(spark, root).collect()}
        every = {r.list_id for r in spark.read.parquet(f"{root}/number_lists.parquet").collect()}
        assert not ids_in & ids_out and ids_in | ids_out == every


def test_palindromes_by_code_point(spark, data_root):
    for root in table_dirs(data_root):
        words = {
            r.list_id: r.word
            for r in spark.read.parquet(f"{root}/number_lists.parquet").select("list_id", "word").collect()
        }
        got = {r.list_id: r.is_palindrome for r in lists.palindrome_words(spark, root).collect()}
        want = {k: (None if w is None else w == w[::-1]) for k, w in words.items()}
        assert got == want


def test_exercise_literals(spark):
    # The set of triples and the probes of the original exercise.
    triples = spark.createDataFrame([(0, 2, 3), (1, 5, 6), (7, 10, 2), (1, 2, 5)], "a int, b int, c int")
    probes = spark.createDataFrame([(1, 1, 2, 5), (2, 1, 2, 4), (3, None, 2, 5)], "id int, a int, b int, c int")
    hits = sequences.tuple_membership(probes, triples, ["a", "b", "c"]).collect()
    assert [r.id for r in hits] == [1]
    misses = sequences.tuple_membership(probes, triples, ["a", "b", "c"], present=False)
    assert sorted(r.id for r in misses.collect()) == [2, 3]

    df = spark.createDataFrame(
        [([2, 3, 7], [7], [6, 1, 3, 4], "fatima", 3)],
        "l1 array<int>, l2 array<int>, l3 array<int>, w string, v bigint",
    )
    row = df.select(
        total_of("l1", "l2").alias("total"),
        tail_sum("l3").alias("tail"),
        sequences.palindromes("w").alias("pal"),
        sequences.is_even(F.col("v")).alias("even"),
    ).first()
    assert (row.total, row.tail, row.pal, row.even) == (19, 7, False, False)


def test_list_edge_cases(spark):
    df = spark.createDataFrame(
        [
            (1, None, None, ""),
            (2, [], [], "Abba"),
            (3, [7], [None, -4], " abba"),
            (4, [None, 3, 4], [1], "abba"),
            (5, [-2, 0, None, 5, -2], None, None),
        ],
        "id int, a array<int>, b array<int>, w string",
    )
    rows = {
        r.id: r
        for r in df.select(
            "id",
            sequences.even_elements("a").alias("evens"),
            sequences.array_total("a", "b").alias("total"),
            tail_sum("a").alias("tail"),
            sequences.palindromes("w").alias("pal"),
        ).collect()
    }
    assert rows[1].evens is None and rows[1].total == 0 and rows[1].tail == 0 and rows[1].pal is True
    assert rows[2].evens == [] and rows[2].pal is False
    assert rows[3].total == 3 and rows[3].tail == 7 and rows[3].pal is False
    assert rows[4].tail == 7 and rows[4].pal is True
    assert rows[5].evens == [-2, 0, -2] and rows[5].tail == 3 and rows[5].pal is None
