"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def _lower_ends(links: DataFrame) -> DataFrame:
    """Per node with a lower neighbour, the lowest one: a map-side combined minimum."""
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _around(links: DataFrame) -> DataFrame:
    """Link the higher neighbours of every node to the lowest node of its neighbourhood."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.join(lowest.hint("merge"), "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
        .distinct()
    )


def _below(links: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the lowest of them."""
    lowest = _lower_ends(links)
    return (
        links.join(lowest.hint("merge"), "high")
        .where("low > lowest")
        .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        .unionByName(lowest.select("high", F.col("lowest").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows (node, component), component its lowest node.

    ``links`` has two long columns, the ends of each link, in any order and with repeats. The two
    star steps alternate until the links no longer change; each round is stored, so the plan does
    not grow, and no node's links need to meet in one task other than as a running minimum. Links are
    joined by shuffles at every size, so the driver never holds them.
    Links to itself or to null are ignored; no links give no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.where("high > low").distinct(), "components")
    state = None
    while True:
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if now == state or now[0] == 0:
            break
        state = now
        links = stored(_below(_around(links)), "components")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
