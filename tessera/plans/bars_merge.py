"""Keeping the bar table current: late and revised bars merged in by (ticker, Date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import merge_into, read_merged, write_partitioned
from tessera.operators.versions import latest_version
from tessera.sources.schemas import STOCK_BARS

BAR_KEY = ["ticker", "Date"]


def bar_partitions(ticker_buckets: int = 1) -> dict:
    """The bar table's layout: by month of the date, and optionally by a hash bucket of the
    ticker.

    Late and revised bars touch few months, so a merge rewrites few partitions. When a month of
    bars is far larger than a few gigabytes, ``ticker_buckets`` > 1 splits each month further so a
    batch from a few tickers rewrites only their buckets. The same value must be used for the
    life of a table.
    """
    parts = {"bar_month": F.date_format(F.col("Date"), "yyyy-MM")}
    if ticker_buckets > 1:
        parts["ticker_bucket"] = F.pmod(F.xxhash64("ticker"), F.lit(ticker_buckets))
    return parts


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STOCK_BARS])


def write_bar_table(base: DataFrame, path: str, ticker_buckets: int = 1) -> None:
    """Create the bar table from a base batch, one row per (ticker, Date), latest version."""
    current = latest_version(_conform(base), BAR_KEY, "loaded_at")
    write_partitioned(current, path, bar_partitions(ticker_buckets))


def upsert_bars(updates: DataFrame, path: str, ticker_buckets: int = 1) -> None:
    """Merge a batch of bars (late, revised or repeated) into the bar table: a bar replaces
    the stored one when it was loaded later, and is inserted when its key is new."""
    merge_into(
        _conform(updates),
        path,
        BAR_KEY,
        bar_partitions(ticker_buckets),
        combine="latest",
        version="loaded_at",
    )


def read_bar_table(spark: SparkSession, path: str, ticker_buckets: int = 1) -> DataFrame:
    return read_merged(spark, path, STOCK_BARS, list(bar_partitions(ticker_buckets)))
