"""Stream of bank contacts: distinct contacts and their outcomes per calendar month of the call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.operators.merge import merge_into, read_merged
from tessera.sources.schemas import BANK_CONTACTS

OUTCOMES = StructType(
    [
        StructField("contact_id", LongType()),
        StructField("contact_ts", TimestampNTZType()),
        StructField("y", StringType()),
    ]
)


def start_outcomes_by_month(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``table`` holding every contact's outcome once, partitioned by the month of the call.

    Each micro-batch is merged by contact, so files may come in any order and a contact may be
    repeated or recorded however late: it is counted once and never lost. The table is the only
    state, and a replayed batch leaves it as it was.
    """
    reader = spark.readStream.schema(BANK_CONTACTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source).select("contact_id", "contact_ts", "y")

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_into(
            batch.distinct(),
            table,
            ["contact_id"],
            {"call_month": F.date_format("contact_ts", "yyyy-MM")},
            combine="replace",
        )

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def outcomes_by_month(spark: SparkSession, table: str) -> DataFrame:
    """Contacts per month of the call, with exact 'yes', exact 'no' and all other outcomes."""
    y = F.col("y")
    counts = read_merged(spark, table, OUTCOMES, ["call_month"]).groupBy(
        F.trunc("contact_ts", "month").cast("date").alias("month_start")
    ).agg(
        F.count("*").alias("contacts"),
        F.count_if(F.coalesce(y == "yes", F.lit(False))).alias("yes_count"),
        F.count_if(F.coalesce(y == "no", F.lit(False))).alias("no_count"),
    )
    return counts.withColumn("other_count", F.expr("contacts - yes_count - no_count"))
