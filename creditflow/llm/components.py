"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.scratch import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges (a, b)`` of 64-bit ids to ``node, component`` for every node with an edge.

    The component is its smallest node.  Each round hangs all higher neighbours
    of a node, then the node itself, onto its lowest neighbour, which needs a
    number of rounds logarithmic in the nodes and never gathers a node's
    neighbours in one place.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        higher = higher.distinct()
        lower = higher.join(_lowest(higher), "a").select("a", "b", "low")
        edges = stored(
            lower.select("a", F.col("low").alias("b"))
            .unionByName(lower.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
