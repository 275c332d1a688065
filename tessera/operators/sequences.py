"""Set, list and string exercises applied to every row of a table.

Membership is a semi or anti join against a de-duplicated lookup; the list and string tests are
higher-order array functions and string functions, so they run per row inside codegen with no
shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import is_palindrome, tail_sum, total_of


def _lookup_keys(lookup: DataFrame, lookup_keys: Sequence[str], keys: Sequence[str]) -> DataFrame:
    # Repeated lookup tuples and tuples with a null can never change a match: drop them first.
    renamed = lookup.select(*[F.col(lk).alias(k) for lk, k in zip(lookup_keys, keys)])
    return renamed.dropna().dropDuplicates()


def tuple_membership(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_keys: Sequence[str] | None = None,
    present: bool = True,
) -> DataFrame:
    """Rows whose key tuple is (``present``) or is not in ``lookup``.

    A null on either side never matches, so rows with a null key are only ever kept as absent.
    The join strategy is Spark's: a lookup that proves small at run time is broadcast by
    adaptive execution, a large one is shuffled and sort-merged.
    """
    right = _lookup_keys(lookup, lookup_keys or keys, keys)
    kept = df.join(right, list(keys), "left_semi" if present else "left_anti")
    return kept.select(*df.columns)


def membership_flag(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_keys: Sequence[str] | None = None,
    name: str = "in_lookup",
) -> DataFrame:
    """``df`` with a boolean column telling whether its key tuple is in ``lookup``."""
    right = _lookup_keys(lookup, lookup_keys or keys, keys).withColumn("__hit", F.lit(True))
    joined = df.join(right, list(keys), "left").select(*df.columns, "__hit")
    return joined.withColumn(name, F.coalesce(F.col("__hit"), F.lit(False))).drop("__hit")


def is_even(c: Column) -> Column:
    """``c % 2 = 0``; negative even numbers and 0 are even."""
    return c % 2 == 0


def even_values(df: DataFrame, col: str) -> DataFrame:
    """Rows whose integer ``col`` is even."""
    return df.filter(is_even(F.col(col)))


def even_elements(array: str | Column) -> Column:
    """The even elements of an array in order, duplicates kept, null elements dropped; a null
    array stays null."""
    a = F.col(array) if isinstance(array, str) else array
    return F.filter(a, lambda x: F.coalesce(is_even(x), F.lit(False)))


def array_total(*arrays: str) -> Column:
    """Sum of all non-null elements of the appended arrays; 0 when there is nothing."""
    return total_of(*arrays)


def tail_sum_match(array: str, n: int = 2, target: int = 7) -> tuple[Column, Column]:
    """(sum of the last ``n`` positions, whether it equals ``target``)."""
    s = tail_sum(array, n)
    return s, s == F.lit(target)


def palindromes(col: str) -> Column:
    """Whether the text equals its reverse by code points, case and spaces counting."""
    return is_palindrome(col)
