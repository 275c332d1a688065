"""Combinations of attribute values and how often they lead to an outcome."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.persistence import persisted
from tessera.session import work_dir
from tessera.sources.tables import write_table

_BITS = 7  # of a pattern's code for each attribute: 0 for any value, then up to 100 frequent values


def frequent_patterns(df: DataFrame, attributes: Sequence[str], hit: Column, percent: int = 1) -> DataFrame:
    """Every combination of two or more attribute values that at least ``percent`` of the rows match.

    Returns (pattern, size, rows, hits, rate, gain). ``pattern`` names its parts in the order of
    ``attributes``, up to nine, as in ``job=student; housing=no``. ``hits`` are the matching rows with
    ``hit``, ``rate`` their share, and ``gain`` is how far it lies above the best rate that remains when
    one part is taken away. Null belongs to no pattern.

    Rows are first counted by their attributes and rare values dropped, so what the patterns are counted
    from is limited by how many values the attributes have, not by the size of the table.
    """
    if len(attributes) * _BITS > 63:
        raise ValueError("at most nine attributes")
    if not 1 <= percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    counts = df.groupBy(*attributes).agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits"))
    with persisted(counts) as combinations:
        total = combinations.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        parts = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(a).alias("value")) for i, a in enumerate(attributes)]))
        common = (
            combinations.select(parts.alias("part"), "n").where("part.value IS NOT NULL")
            .groupBy("part").agg(F.sum("n").alias("n")).where(F.col("n") * 100 >= total * percent)
        )
        values: list[list[str]] = [[] for _ in attributes]
        for part, _ in common.collect():  # 100 for each attribute at most
            values[part["i"]].append(part["value"])
    fields = [((1 << _BITS) - 1) << (_BITS * i) for i in range(len(attributes))]
    places = [F.array(*map(F.lit, v)).cast("array<string>") for v in values]
    code, absent = F.lit(0).cast("long"), F.lit(0).cast("long")
    for i, (a, known) in enumerate(zip(attributes, places)):
        place = F.coalesce(F.array_position(known, F.col(a)), F.lit(0))
        code = code + F.shiftleft(place, _BITS * i)
        absent = absent + F.when(place == 0, F.lit(fields[i])).otherwise(F.lit(0))
    coded = counts.select(code.alias("code"), absent.alias("absent"), "n", "hits")
    coded = coded.groupBy("code", "absent").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    masks = [sum(f for f, used in zip(fields, chosen) if used) for chosen in product([0, 1], repeat=len(fields))][1:]
    every = coded.withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
    found = (
        every.where(F.col("mask").bitwiseAND(F.col("absent")) == 0)
        .groupBy(F.col("code").bitwiseAND(F.col("mask")).alias("code"))
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .where(F.col("n") * 100 >= total * percent)
        .withColumn("rate", F.col("hits") / F.col("n"))
    )
    held = F.filter(F.array(*[F.lit(f).cast("long") for f in fields]), lambda f: F.col("code").bitwiseAND(f) != 0)
    # At most 511 patterns match a row, so there are at most 511 for each frequent hundredth: stored, not counted twice.
    found = write_table(found.withColumn("held", held), work_dir(df.sparkSession, "patterns"))
    shorter = found.where(F.size("held") > 1).select(
        F.col("code").alias("whole"), F.explode("held").alias("left_out")
    ).withColumn("code", F.col("whole").bitwiseAND(F.bitwise_not("left_out")))
    best = shorter.join(found.select("code", "rate"), "code").groupBy(F.col("whole").alias("code")).agg(F.max("rate").alias("best"))
    names = []
    for i, (a, known) in enumerate(zip(attributes, places)):
        place = F.shiftright(F.col("code"), _BITS * i).bitwiseAND((1 << _BITS) - 1).cast("int")
        names.append(F.when(place > 0, F.concat(F.lit(f"{a}="), F.get(known, place - 1))))
    return found.join(best, "code").select(
        F.concat_ws("; ", *names).alias("pattern"), F.size("held").alias("size"), F.col("n").alias("rows"),
        "hits", "rate", (F.col("rate") - F.col("best")).alias("gain"),
    )
