"""Merging batches of rows into a partitioned parquet table by key.

The table is partitioned by coarse columns derived from the key (for bars, the month of the date
and a hash bucket of the ticker), so every key lives in exactly one partition. A merge reads only
the partitions the batch touches (a literal partition filter), combines old and new rows per
key, stages the result, and then replaces exactly those partitions. Untouched partitions are
never read or rewritten.

Every combine rule here is idempotent: merging the same batch twice leaves the table as it was
after the first merge, so a job that is retried, or a stream that replays a micro-batch after a
restart, cannot double-apply it.

Replacing partitions is not atomic, so a merge first completes its staged result and marks it. If
a merge stops while replacing, the next one finds the mark and applies the staged result again
before it does anything else; no stored row is lost. A table's results are staged in one folder beside
it, whoever merges, so a job finishes what a stream left and the other way round. Merges into one
table must follow one another.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.persistence import persisted
from tessera.operators.versions import latest_version


_STAGED, _APPLIED = "_STAGED", "_APPLIED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _mark(spark: SparkSession, folder: str, mark: str) -> None:
    fs, jpath = _fs(spark, f"{folder}/{mark}")
    fs.create(jpath, True).close()


def _unapplied(spark: SparkSession, root: str) -> list[str]:
    """Staged results under ``root`` that are complete but not known to be applied."""
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    folders = [str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isDirectory()]
    return [
        f for f in folders if path_exists(spark, f"{f}/{_STAGED}") and not path_exists(spark, f"{f}/{_APPLIED}")
    ]


def _replace(spark: SparkSession, staging: str, path: str, schema: StructType, names: Sequence[str]) -> None:
    """Replace the partitions of the table that ``staging`` holds."""
    (
        read_partitioned(spark, staging, schema, names)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*names)
        .parquet(path)
    )


def _remove_own(spark: SparkSession, path: str) -> None:
    # Only ever called on a staging folder this module created in the same call.
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _clustered(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows grouped by partition before a partitioned write.

    Without it every task writes a file into every partition it holds rows for, which is
    thousands of small files. The ``rebalance`` hint hash-partitions by the partition columns
    and lets adaptive execution split an oversized partition (a hot ticker) over several tasks
    and merge small ones, so files come out near the advisory size.
    """
    return df.hint("rebalance", *names)


def write_partitioned(df: DataFrame, path: str, partitions: Mapping[str, Column]) -> None:
    """Create (or replace) a table at ``path`` partitioned by the named expressions."""
    names = list(partitions)
    out = _clustered(df.withColumns(dict(partitions)), names)
    out.write.mode("overwrite").partitionBy(*names).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str]):
    """The table with its partition columns (read as text, never type-inferred)."""
    full = StructType(list(schema.fields))
    for name in partitions:
        full = full.add(name, "string")
    return spark.read.schema(full).parquet(path)


def _touched_filter(batch: DataFrame, names: Sequence[str]) -> Column:
    """A partition filter selecting exactly the partitions ``batch`` writes to.

    The distinct partition values are gathered on the driver: their number is bounded by the
    table's partition layout (calendar months times key buckets), never by the data. A literal
    filter is pruned by the file index before any file is opened, on every plan shape.
    """
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(n), F.lit("\u0000")) for n in names])
    touched = [r[0] for r in batch.select(key.alias("k")).distinct().collect()]
    return key.isin(touched)


def merge_into(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    partitions: Mapping[str, Column],
    combine: str = "latest",
    version: str | None = None,
) -> None:
    """Merge ``updates`` into the table at ``path`` (created when missing).

    ``partitions`` names the partition columns and the expressions deriving them from a row;
    they must be functions of ``keys``, so each key lives in one partition.

    ``combine`` decides what a key holds afterwards:

    * ``"latest"``  - the row with the greatest ``version`` among old and new rows;
    * ``"replace"`` - the new row when the batch has the key (the batch holds one row per key);
    * ``"max:<col>"`` - one row per key with the greatest non-null ``<col>`` of old and new.
    """
    with persisted(updates) as batch:
        _merge(batch, path, keys, partitions, combine, version)


def _merge(
    updates: DataFrame, path: str, keys: Sequence[str], partitions: Mapping[str, Column],
    combine: str, version: str | None,
) -> None:
    spark = updates.sparkSession
    staging_root = path.rstrip("/") + "_staging"
    schema = updates.schema
    names = list(partitions)
    for staging in _unapplied(spark, staging_root):
        _replace(spark, staging, path, schema, names)
        _mark(spark, staging, _APPLIED)
    upd = updates.withColumns({n: e.cast("string") for n, e in partitions.items()})
    if not path_exists(spark, path):
        upd.limit(0).write.mode("overwrite").partitionBy(*names).parquet(path)
    stored = read_partitioned(spark, path, schema, names)
    old = stored.filter(_touched_filter(upd, names))
    group = [*keys, *names]

    if combine == "latest":
        merged = latest_version(old.unionByName(upd), group, version)
    elif combine == "replace":
        merged = old.join(upd.select(*group), group, "left_anti").unionByName(upd)
    elif combine.startswith("max:"):
        col = combine.split(":", 1)[1]
        merged = (
            old.unionByName(upd)
            .groupBy(*group)
            .agg(F.max(col).alias(col))
            .select(*schema.fieldNames(), *names)
        )
    else:
        raise ValueError(f"unknown combine rule {combine!r}")

    # The merged partitions are staged first: a table cannot be overwritten by a job that is
    # still reading it. The staging folder is this call's own and is removed afterwards.
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    _clustered(merged, names).write.mode("overwrite").partitionBy(*names).parquet(staging)
    _mark(spark, staging, _STAGED)
    _replace(spark, staging, path, schema, names)
    _mark(spark, staging, _APPLIED)
    _remove_own(spark, staging)


def read_merged(
    spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str]
) -> DataFrame:
    """The merged table without its partition columns."""
    return read_partitioned(spark, path, schema, partitions).drop(*partitions)
