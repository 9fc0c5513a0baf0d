"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.workspace import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has two columns of node ids, in any order and with repeats.
    Returns ``node, component``.  Each pass links every node's larger neighbours
    to its smallest one, then the smaller ones likewise, until all components are
    stars; the passes grow with the logarithm of the longest chain.  Edges stay
    rows throughout, so a node with very many neighbours is never gathered.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    links, before = written(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        large = (
            both.where("low > node").join(lowest, "node")
            .select(F.col("low").alias("node"), F.col("root").alias("low"))
            .unionByName(lowest.where("root < node").select("node", F.col("root").alias("low")))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (
            large.join(lowest, "node").where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))
            .unionByName(lowest.select("node", F.col("root").alias("low")))
            .distinct()
        )
        links = written(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("low").alias("component"))
        before = now
