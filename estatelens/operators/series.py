"""Consecutive pairs within a per-key time series, without a per-key window.

A window partitioned by key alone sends every row of a key to one task, which
breaks when one key (a constantly refetched URL) holds a large share of the
rows. Here rows are first paired inside ``(key, hour)`` buckets; each bucket's
first row then takes its predecessor from the last row of the nearest earlier
bucket, found with a window over one row per bucket. A key's bucket count is
bounded by its time span, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def consecutive_pairs(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value_cols: list[str],
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Pair each row with the previous row of the same ``key`` in
    ``(ts, tiebreak)`` order.

    Returns ``key``, ``prev`` and ``cur`` structs holding ``ts``,
    ``tiebreak`` and ``value_cols``; the first row of each key has no pair.
    """
    fields = [ts, tiebreak, *value_cols]
    rows = df.select(
        key,
        F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)).alias("_b"),
        F.struct(*fields).alias("cur"),
    )
    order = [F.col(f"cur.{ts}"), F.col(f"cur.{tiebreak}")]
    in_bucket = Window.partitionBy(key, "_b").orderBy(*order)
    rows = rows.withColumn("prev", F.lag("cur").over(in_bucket))
    last_of_bucket = rows.groupBy(key, "_b").agg(
        F.max_by("cur", F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_b")
    carry = last_of_bucket.select(key, "_b", F.lag("_last").over(across).alias("_carry"))
    firsts = rows.where(F.col("prev").isNull()).drop("prev").join(carry, [key, "_b"]).select(
        key, "cur", F.col("_carry").alias("prev")
    )
    inner = rows.where(F.col("prev").isNotNull()).select(key, "cur", "prev")
    return inner.unionByName(firsts).where(F.col("prev").isNotNull())
