"""List exercise jobs over ``number_lists`` and the fixed ``digit_triples`` lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sequences
from tessera.sources.tables import read_table

PROBES = ["probe_a", "probe_b", "probe_c"]
TRIPLE = ["a", "b", "c"]


def _lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "number_lists")


def _triples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digit_triples")


def triple_membership(spark: SparkSession, root: str) -> DataFrame:
    """List rows whose probe triple is one of the digit triples."""
    lists = _lists(spark, root).select("list_id", *PROBES)
    return sequences.tuple_membership(lists, _triples(spark, root), PROBES, TRIPLE, present=True)


TRIPLE_MEMBERSHIP_SQL = """
SELECT list_id, probe_a, probe_b, probe_c FROM number_lists n
WHERE EXISTS (SELECT 1 FROM digit_triples t
              WHERE t.a = n.probe_a AND t.b = n.probe_b AND t.c = n.probe_c)
"""


def triple_absence(spark: SparkSession, root: str) -> DataFrame:
    """List rows whose probe triple is not one of the digit triples (null probes included)."""
    lists = _lists(spark, root).select("list_id", *PROBES)
    return sequences.tuple_membership(lists, _triples(spark, root), PROBES, TRIPLE, present=False)


TRIPLE_ABSENCE_SQL = """
SELECT list_id, probe_a, probe_b, probe_c FROM number_lists n
WHERE NOT EXISTS (SELECT 1 FROM digit_triples t
                  WHERE t.a = n.probe_a AND t.b = n.probe_b AND t.c = n.probe_c)
"""


def even_values(spark: SparkSession, root: str) -> DataFrame:
    """List rows whose value is even."""
    return sequences.even_values(_lists(spark, root).select("list_id", "value"), "value")


EVEN_VALUES_SQL = "SELECT list_id, value FROM number_lists WHERE value % 2 = 0"


def even_list_elements(spark: SparkSession, root: str) -> DataFrame:
    """The even elements of each first list, in order."""
    lists = _lists(spark, root)
    return lists.select("list_id", sequences.even_elements("first_list").alias("evens"))


EVEN_LIST_ELEMENTS_SQL = """
SELECT list_id, list_filter(first_list, lambda x: x IS NOT NULL AND x % 2 = 0) AS evens
FROM number_lists
"""


def list_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all elements of both lists of each row."""
    lists = _lists(spark, root)
    return lists.select("list_id", sequences.array_total("first_list", "second_list").alias("total"))


LIST_TOTALS_SQL = """
SELECT list_id,
       CAST(coalesce(list_sum(coalesce(first_list, [])), 0)
            + coalesce(list_sum(coalesce(second_list, [])), 0) AS BIGINT) AS total
FROM number_lists
"""


def tail_sum_match(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the last two elements of each first list, and whether it is 7."""
    total, hit = sequences.tail_sum_match("first_list", 2, 7)
    return _lists(spark, root).select("list_id", total.alias("tail_sum"), hit.alias("is_7"))


# The last two positions of a list, null elements adding 0.
_TAIL_SQL = """CAST(coalesce(list_sum(list_transform(
        coalesce(first_list, [])[greatest(len(coalesce(first_list, [])) - 1, 1):],
        lambda x: coalesce(x, 0))), 0) AS BIGINT)"""

TAIL_SUM_MATCH_SQL = f"""
SELECT list_id, {_TAIL_SQL} AS tail_sum, {_TAIL_SQL} = 7 AS is_7 FROM number_lists
"""


def palindrome_words(spark: SparkSession, root: str) -> DataFrame:
    """Whether each word reads the same reversed."""
    lists = _lists(spark, root)
    return lists.select("list_id", sequences.palindromes("word").alias("is_palindrome"))


def list_exercises(spark: SparkSession, root: str) -> DataFrame:
    """All five exercises for every list row in one pass (plus one join for membership)."""
    lists = _lists(spark, root)
    flagged = sequences.membership_flag(lists, _triples(spark, root), PROBES, TRIPLE, "in_triples")
    tail, tail_hit = sequences.tail_sum_match("first_list", 2, 7)
    return flagged.select(
        "list_id",
        "in_triples",
        sequences.is_even(F.col("value")).alias("value_even"),
        sequences.array_total("first_list", "second_list").alias("total"),
        tail.alias("tail_sum"),
        tail_hit.alias("tail_is_7"),
        sequences.palindromes("word").alias("is_palindrome"),
    )


LIST_EXERCISES_SQL = f"""
SELECT list_id,
       EXISTS (SELECT 1 FROM digit_triples t
               WHERE t.a = n.probe_a AND t.b = n.probe_b AND t.c = n.probe_c) AS in_triples,
       value % 2 = 0 AS value_even,
       CAST(coalesce(list_sum(coalesce(first_list, [])), 0)
            + coalesce(list_sum(coalesce(second_list, [])), 0) AS BIGINT) AS total,
       {_TAIL_SQL} AS tail_sum,
       {_TAIL_SQL} = 7 AS tail_is_7,
       word = reverse(word) AS is_palindrome
FROM number_lists n
"""
