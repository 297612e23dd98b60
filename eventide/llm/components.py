"""Connected components of a graph of links by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.work import saved


def _lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each node's lowest neighbour. Written, so that a hub's edges can be split in the next join."""
    return saved(edges.groupBy(node).agg(F.min(other).alias("low")), "lowest-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the lowest of the node and its neighbours."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = F.least("low", "u")
    return both.where("v > u").join(_lowest(both, "u", "v"), "u").select(F.col("v").alias("u"), low.alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them. Edges run from high to low."""
    lows = _lowest(edges, "u", "v")
    lower = edges.join(lows, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return lower.union(lows.select("u", F.col("low").alias("v")))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either the lowest of its component or has that one as its only neighbour."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("upper")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.max("upper").alias("upper"), F.count(F.lit(1)).alias("n"))
    return nodes.where("upper = 1 and n > 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """Lowest reachable node of every linked node: ``node, component``.

    ``links`` has two integer columns; direction, repeats and self-links don't matter. It should be a
    stored table, since it is read several times.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    while not _are_stars(edges):
        large = saved(_large_star(edges).distinct(), "large-star")
        edges = saved(_small_star(large).distinct(), "small-star")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
