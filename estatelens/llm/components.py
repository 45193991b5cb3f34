"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import stored


def settled(edges: DataFrame) -> bool:
    """Whether links ``a, b``, each from a node to a smaller one, form stars only, so that no node is left to move."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("x"))
    nodes = ends.groupBy("x.node").agg(F.sum("x.up").alias("up"), F.max("x.down").alias("down"))
    return nodes.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Large-star and small-star steps in turn pull every node to the smallest one
    within reach, until only stars are left. Each step is an aggregate by node and a
    join, so hubs are combined before the shuffle; links stay in shared storage.
    """
    order = F.when(F.col("a") > F.col("b"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(links.where("a <> b").select(order.alias("e")).select("e.a", "e.b").distinct(), "links")
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("low"))
        large = both.where("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lower = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(lower, F.col("a") == F.col("hub"))
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(),
            "links",
        )
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
