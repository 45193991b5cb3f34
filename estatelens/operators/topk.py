"""Top-k per group that stays parallel when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them.

    Two phases: rows are first ranked inside ``(group, salt)`` buckets, where
    the salt is a hash of the whole row, so a group holding a large share of
    the data is split across ``salt_buckets`` tasks; only each bucket's top
    ``k`` survive. The final ranking then sees at most ``k * salt_buckets``
    rows per group. ``order`` must be a total order for ranks to be unique.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
