"""Deal records into weighted shards by rendezvous hashing.

Every shard draws a lot for every record from the record's key and the shard's number alone, and the
lowest lot wins. A new shard can only win records for itself, and the records of a shard that goes are
shared out among the others; all other records stay where they are. Dividing a lot by the shard's
weight gives each shard its share of the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.numbering import numbered, shares_of


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that a record's ``key`` falls to.

    The key is taken as text, so its column type doesn't matter. Null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def lot(s: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), s["shard"]), 12) + 0.5) / 2.0**52
        return F.struct((-F.ln(drawn) / s["weight"]).alias("lot"), s["shard"].alias("shard"))

    return F.array_min(F.transform(shards, lot))["shard"]


def shard_records(records: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """The records with ``shard`` (int) and ``slot`` (long), their place in it, gapless from 0.

    All columns are kept, but for any of the input's own named shard or slot, which the new ones
    replace. Records with equal keys go to the same shard and take different slots there; so do
    records whose key is null. An empty table gives no rows.
    """
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    placed = records.select(*(F.col(f"`{c}`") for c in kept), shard_of(F.col(f"`{key}`"), weights).alias("shard"))
    largest = records.count() * max(weights) / sum(weights)
    slots = numbered(placed, "shard", F.col(f"`{key}`"), shares_of(F.lit(largest)))
    return slots.select("row.*", F.col("number").alias("slot"))


def write_shards(records: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id") -> DataFrame:
    """Write every shard to a folder of its own under ``path``, and return the stored records.

    ``path`` must not exist yet. A shard without records has no folder.
    """
    placed = shard_records(records, weights, key)
    placed.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(placed.schema).parquet(path)
