"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node next to it."""
    both = edges.select("u", "v").union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links the smaller neighbours of a node, and the node itself, to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    others = edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(low.select("u", F.col("low").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v) that is not its component's smallest.

    Alternates two steps that redraw edges towards smaller nodes, until each component
    is a star around its smallest node.  The number of rounds grows with the logarithm
    of a component's size, and no step gathers a node's neighbours in one row.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        # The graph is the same as before exactly if its edges are.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
