"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    Links are moved to ever smaller neighbours in turn from both ends (large star and
    small star) until each node hangs on the smallest one of its component, which takes
    few rounds even for long chains. Each round is a grouped minimum and a join over the
    links; nothing passes through the driver but a count and a checksum.
    """
    edges, before = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        edges = _hang(both, F.col("v") > F.col("u"))
        edges = stored(_hang(edges, F.lit(True)), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())


def _hang(edges: DataFrame, moved: Column) -> DataFrame:
    """Link each node's ``moved`` neighbours, and the node, to the smallest among the node and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = edges.where(moved).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
    return out.where("u <> v").distinct()
