"""Streams of daily bars: the current-bar table and each ticker's yearly highest High."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.operators.merge import merge_into, read_merged
from tessera.plans.bars_merge import read_bar_table, upsert_bars
from tessera.sources.schemas import STOCK_BARS


def bar_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """New parquet files of bars under ``source``, read with the declared bar schema."""
    reader = spark.readStream.schema(STOCK_BARS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _start(stream: DataFrame, apply, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest_bars(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``table`` holding the latest version of every (ticker, Date) bar seen so far.

    Each micro-batch is merged with the latest-``loaded_at`` rule, so however late a bar
    arrives, and in whatever order files come, the table ends the same. With ``once`` the query
    processes what is there and stops; otherwise it polls every minute.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(batch, table)

    return _start(bar_stream(spark, source, max_files), apply, checkpoint, once)


def latest_bars(spark: SparkSession, table: str) -> DataFrame:
    return read_bar_table(spark, table)


YEARLY_MAX = StructType(
    [
        StructField("ticker", StringType()),
        StructField("year", IntegerType()),
        StructField("max_high", DoubleType()),
    ]
)


def start_yearly_max_high(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``table`` holding each ticker's greatest High per calendar year over every bar
    seen, revised and repeated ones included.

    Each micro-batch is reduced to one row per (ticker, year) inside its tasks, then merged
    with the greatest-value rule: the table itself is the running state, and replaying a batch
    cannot change a maximum.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("ticker", F.year("Date").cast("int").alias("year")).agg(
            F.max("High").alias("max_high")
        )
        merge_into(
            partial,
            table,
            ["ticker", "year"],
            {"year_part": F.col("year")},
            combine="max:max_high",
        )

    return _start(bar_stream(spark, source, max_files), apply, checkpoint, once)


def yearly_max_high(spark: SparkSession, table: str) -> DataFrame:
    return read_merged(spark, table, YEARLY_MAX, ["year_part"])
