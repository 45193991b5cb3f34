"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.frames import packed, unpacked

WORD = r"[^\x20\x09-\x0D]+"
#: Groups into which rows of one source and about one size are dealt.
DEALS = 64
RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size of each source, from one row ``(source, source_size)`` each.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the total by them. A target stops at ``most`` times its
    source; what is over is shared again by weight. Going through the sources in
    the order in which they reach their limit, a source is at it exactly if the
    share that is left for it is no smaller.
    """
    every = Window.partitionBy()
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    ranked = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
    turn = every.orderBy("full_at", F.col("source").asc_nulls_last())
    before = turn.rowsBetween(Window.unboundedPreceding, -1)
    onward = turn.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levels = ranked.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return levels.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """Say how many ``copies`` of each document the mix takes.

    Sizes are in words. Every document of a source is expected ``target /
    source_size`` times. Documents are put in a fixed order within their source
    (by size, then dealt by id), the expected copies are summed along it from one
    offset per source, and a document is taken once for each whole number that
    its step crosses. As the order goes by size, the words taken stay within
    about one document of the target.

    The running sum has two levels, sums of small groups and places within
    them, so no source is ever sorted in one task. Reruns give the same mix.

    Returns the ``keep`` columns (all if None) and ``size``, ``source_size``,
    ``target``, ``copies``; columns of those names in the input are replaced. A
    null source is a source of its own; a null or empty text has size 0; rows
    equal in id and size are interchangeable.
    """
    kept = docs.select(*keep) if keep else docs
    bits = F.length(F.bin(F.col("size")))
    rows = packed(docs, "source", "doc_id", word_count(F.col("text")).alias("size"), keep=kept).select(
        "*",
        (bits * 64 + F.expr("shiftright(size, greatest(length(bin(size)) - 6, 0))")).alias("bin"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DEALS)).alias("deal"),
    )
    groups = rows.groupBy("source", "bin", "deal").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    along = Window.partitionBy("source").orderBy("bin", "deal").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        groups.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.struct("source", "bin", "deal").alias("group"), "before", "source_size", "target")
    )
    place = F.row_number().over(Window.partitionBy("source", "bin", "deal").orderBy("doc_id", "size"))
    joined = rows.withColumn("place", place).join(
        placed,
        F.col("source").eqNullSafe(F.col("group.source")) & (F.col("bin") == F.col("group.bin")) & (F.col("deal") == F.col("group.deal")),
    )
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed + 1)), F.lit(1024)) / 1024
    reached = lambda steps: F.floor(offset + each * steps)
    last = F.col("before") + F.col("place")
    return joined.select(
        *unpacked(kept, RESULTS), "size", "source_size", "target",
        F.least(reached(last) - reached(last - 1), F.ceil(each)).cast("long").alias("copies"),
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy taken, numbered from 1 in ``copy``, which replaces a column of that name."""
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
