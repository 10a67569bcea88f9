"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from melodex.plans.storage import cut_lineage


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``u`` the lowest id among itself and its neighbours."""
    return links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = cut_lineage(links.where(F.col("u") != F.col("v")).distinct())
    mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return links, tuple(mark)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the lowest id it is connected to) of every node of ``links`` (``a``, ``b``).

    Large-star and small-star steps take turns: each node ties its higher, then its lower
    neighbours to the lowest one, until only stars are left. That takes about as many turns
    as the logarithm of the longest path. Steps aggregate before they shuffle, and every turn
    is stored, so neither a node with very many links nor a lost executor is a problem.
    """
    links, mark = _stored(links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    while True:
        both = links.union(links.select("v", "u"))
        large = both.join(_lowest_neighbour(both), "u").where(F.col("v") > F.col("u"))
        large = large.select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
        small = down.join(_lowest_neighbour(down), "u")
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            _lowest_neighbour(down).select("u", F.col("low").alias("v"))
        )
        links, now = _stored(small)
        if now == mark:
            break
        mark = now
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )
