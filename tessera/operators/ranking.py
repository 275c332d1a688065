"""Ranking whole tables into equal groups without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import write_table

# monotonically_increasing_id holds the task number above these bits and the row number in them.
_ROW_BITS = 33


def equal_groups(
    df: DataFrame, order: Sequence[Column], groups: int, path: str, out: str = "group"
) -> DataFrame:
    """Number the rows from 1 to ``groups`` along ``order``, in groups whose sizes differ by at most 1.

    ``order`` should end in a unique key: equal rows then still spread over tasks, and a rerun gives
    the same groups. Rows are range-partitioned, sorted within their task and stored at ``path``
    with their place there; a row's rank is that place plus the rows of all earlier tasks. Only the
    row counts, one for each task, meet in a single task.
    """
    placed = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__place", F.monotonically_increasing_id())
    )
    placed = write_table(placed, path).withColumn("__task", F.shiftright("__place", _ROW_BITS))
    sizes = placed.groupBy("__task").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "__task",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__rows").over(Window.partitionBy()).alias("__total"),
    )
    rank = F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    group = F.floor(rank * groups / F.col("__total")).cast("int") + 1
    return placed.join(offsets, "__task").withColumn(out, group).select(*df.columns, out)
