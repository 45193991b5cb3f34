"""Groups of nodes that chains of links join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links (a, b)``; linked nodes have the same group.

    In each round every group joins the neighbour that comes first in a random order,
    and links within one group go. The order changes from round to round, so a chain of
    any length is used up in about as many rounds as its length has digits.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = ends.select("node", F.col("node").alias("group")).checkpoint()
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)), F.col(c))
        first = both.groupBy("a").agg(F.min(order("b")).alias("low")).where(F.col("low") < order("a"))
        moves = first.select(F.col("a").alias("old"), F.col(f"low.b").alias("new")).checkpoint()
        moved = lambda df, c: df.join(moves, F.col(c) == F.col("old"), "left").withColumn(c, F.coalesce("new", c)).drop("old", "new")
        groups = moved(groups, "group").checkpoint()
        links = moved(moved(links, "a"), "b").where("a <> b").distinct().checkpoint()
    return groups
