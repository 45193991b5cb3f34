"""Exact near-duplicate search over word-shingle sets.

Texts become sets of word 3-grams ("shingles"). Pairs whose Jaccard
similarity reaches ``threshold`` are found exactly with prefix filtering:
order every set's shingles by global rarity; two sets with Jaccard >= t must
share one of the first ``|s| - ceil(t * |s|) + 1`` shingles of each, and ``k``
of them if both prefixes are ``k - 1`` longer. Only pairs that do are compared,
and each candidate's similarity is computed exactly on the full sets.

Identical sets are collapsed first, so copies of one stock text cost one set;
their URL pairs (similarity 1.0) are part of the answer and are emitted from
the membership table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shingles that the longer prefixes of two near copies have in common.
COMMON = 8

_SPACE = r"[\s\x{1c}-\x{1f}\x{85}\p{Z}]+"


def word_shingles(text_col, n: int = 3):
    """Distinct word n-grams of a text, lower-cased, split at runs of Unicode
    whitespace. Texts with fewer than ``n`` words give an empty array."""
    words = F.filter(F.split(F.lower(text_col), _SPACE, -1), lambda w: w != F.lit(""))

    def grams(ws):
        return F.when(
            F.size(ws) >= n,
            F.transform(
                F.sequence(F.lit(1), F.size(ws) - (n - 1)),
                lambda i: F.concat_ws(" ", *[F.element_at(ws, i + k) for k in range(n)]),
            ),
        ).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.element_at(F.transform(F.array(words), grams), 1))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.9) -> DataFrame:
    """All pairs of distinct ids whose shingle-set Jaccard is >= ``threshold``.

    Returns ``id_a < id_b`` (by code point) and the exact ``similarity``.
    """
    sets = docs.select(F.col(id_col).alias("id"), word_shingles(F.col(text_col)).alias("sh")).where(
        F.size("sh") > 0
    )
    # Sets feed five branches below; materialise them once (narrow rows, no
    # page bodies) in the session's checkpoint location.
    sets = sets.withColumn("set_key", F.sha2(F.array_join(F.array_sort("sh"), "\n"), 256)).checkpoint()
    members = sets.select("set_key", "id")
    distinct_sets = sets.groupBy("set_key").agg(F.any_value("sh").alias("sh")).withColumn("n", F.size("sh"))

    # Shingles are counted and compared by 64-bit hashes, a few bytes instead of three words.
    hashes = F.array_distinct(F.transform("sh", lambda s: F.xxhash64(s)))
    tokens = distinct_sets.select("set_key", "n", F.explode(hashes).alias("tok"))
    freq = tokens.groupBy("tok").agg(F.count("*").alias("df"))
    ranked = tokens.join(freq, "tok").withColumn(
        "rk", F.row_number().over(Window.partitionBy("set_key").orderBy("df", "tok"))
    )
    # The epsilon keeps float error from shortening a prefix (which could lose pairs).
    prefix_len = (F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9)) + 1).cast("int")
    heads = ranked.where(F.col("rk") < prefix_len + COMMON).groupBy("set_key", "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rk", "tok"))), lambda t: t["tok"]).alias("head")
    )
    prefix = heads.select("set_key", "n", "head", F.explode(F.slice("head", F.lit(1), prefix_len)).alias("tok"))
    a, b = prefix.alias("a"), prefix.alias("b")
    larger = F.greatest("a.n", "b.n") * F.lit(threshold) - F.lit(1e-9)
    common = F.array_intersect("a.head", "b.head")
    # Only pairs that can still be near copies leave the join, each at its rarest common shingle.
    cand = a.join(
        b,
        (F.col("a.tok") == F.col("b.tok"))
        & (F.col("a.set_key") < F.col("b.set_key"))
        & (F.least("a.n", "b.n") >= larger)
        & (F.size(common) >= F.least(F.lit(COMMON), F.ceil(larger)))
        & (F.try_element_at(common, F.lit(1)) == F.col("a.tok")),
    ).select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
    sa = distinct_sets.select(F.col("set_key").alias("ka"), F.col("sh").alias("sa"))
    sb = distinct_sets.select(F.col("set_key").alias("kb"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    scored = (
        cand.join(sa, "ka")
        .join(sb, "kb")
        .select("ka", "kb", (inter / (F.size("sa") + F.size("sb") - inter)).alias("similarity"))
        .where(F.col("similarity") >= F.lit(threshold))
    )
    ma = members.select(F.col("set_key").alias("ka"), F.col("id").alias("ia"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("id").alias("ib"))
    across = scored.join(ma, "ka").join(mb, "kb").select("ia", "ib", "similarity")
    m1 = members.alias("m1")
    m2 = members.alias("m2")
    within = (
        m1.join(m2, (F.col("m1.set_key") == F.col("m2.set_key")) & (F.col("m1.id") < F.col("m2.id")))
        .select(F.col("m1.id").alias("ia"), F.col("m2.id").alias("ib"), F.lit(1.0).alias("similarity"))
    )
    both = across.unionByName(within)
    return both.select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"
    )


def prefix_length(n: int, threshold: float) -> int:
    """Prefix size used for a set of ``n`` shingles (exposed for tests)."""
    return n - math.ceil(n * threshold - 1e-9) + 1
