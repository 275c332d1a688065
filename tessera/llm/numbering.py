"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARE = 20_000  # rows of one group that are numbered in one task


def shares_of(size: Column) -> Column:
    """In how many shares a group of ``size`` rows is numbered."""
    return F.floor(size / _SHARE) + 1


def numbered(rows: DataFrame, group: str, key: Column, shares: Column) -> DataFrame:
    """Rows (row, number): each row as a struct with its number from 0 within its ``group``.

    A group is dealt by ``key`` into ``shares`` that are numbered apart, and a share starts where the
    ones before it end, so that no task holds a whole group. Rows of equal ``key`` get different
    numbers in any order.
    """
    dealt = rows.select(
        F.struct("*").alias("row"), F.col(group).alias("group"), key.alias("key"),
        F.pmod(F.xxhash64(key), shares).alias("share"),
    )
    earlier = Window.partitionBy("group").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("group", "share").agg(F.count("*").alias("n")).select(
        "group", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("group", "share").orderBy("key"))
    return dealt.withColumn("place", place).join(starts, ["group", "share"]).select(
        "row", (F.col("start") + F.col("place") - 1).alias("number")
    )
