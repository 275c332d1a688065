"""Reducing a table of versioned rows to its current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``version`` (exact copies collapse).

    Written as ``row_number() = 1`` so the optimizer plans a partial group limit before the
    shuffle: each task keeps one row per key, the exchange moves only those, and the final
    limit after it picks the winner. Only the columns later steps use are read.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def distinct_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for tables whose rows equal in their key are full copies.

    Select the columns a job needs first, then take distinct rows: because copies agree in
    every column, this is one row per key. It plans as a hash aggregate on the selected
    columns with a partial aggregate before the shuffle, so copies collapse inside each task;
    ``dropDuplicates(key)`` would instead need ``first()`` over every other column, which
    falls back to a sort-based aggregate for text columns and reads all of them.
    """
    selected = df.select(*columns) if columns else df
    return selected.distinct()
