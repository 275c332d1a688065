"""Parquet tables: one file or folder per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps the schema, so no inference pass runs, and filters and column selections made
    later reach the scan (``PushedFilters`` and ``ReadSchema`` in the plan). A declared ``schema``
    takes the place of the stored one: other columns are left out, absent ones are null.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` (replacing it) and return the stored table.

    Returning the re-read table cuts the lineage: later steps start from the files, so a lost
    executor costs a re-read rather than a recomputation of everything upstream.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
