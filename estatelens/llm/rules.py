"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.frames import others, stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Rates that are judged, each with the least width of its usual range. The
#: width keeps documents whose group hardly varies from falling out over a trifle.
RATES = {"word_length": 2.0, "symbol_rate": 0.1, "dup_line_rate": 0.1, "repeat_rate": 0.1}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULTS = (*COUNTS, "base_failed", "kept")


def text_counts(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The ``keep`` columns and ``COUNTS`` of every row's text; see ``quality_rules``.

    Each step is a projection of its own, so that no array is built twice.
    Repeated windows of three words are found by sorting their hashes within the
    row: equal neighbours are repeats.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*keep, text.alias("_text")).withColumn(
        "_words", F.filter(F.split("_text", BLANKS), lambda w: w != "")
    )
    windows = F.expr(
        "transform(sequence(0, size(_words) - 3), i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as i))"
    )
    lines = split.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).withColumn(
        "_windows", F.when(F.size("_words") >= 3, F.sort_array(windows))
    )
    repeated = lines.withColumn(
        "_at",
        F.expr(
            "array_sort(transform(filter(_windows, (x, k) -> x.h <=> get(_windows, k - 1).h or x.h <=> get(_windows, k + 1).h), x -> x.i))"
        ),
    )
    covered = F.expr("aggregate(transform(_at, (x, k) -> least(3, coalesce(get(_at, k + 1) - x, 3))), 0, (a, x) -> a + x)")
    return repeated.select(
        *others(repeated, ("_text", "_words", "_lines", "_windows", "_at")),
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_rate": F.col("n_symbols") / words,
        "dup_line_rate": F.col("n_dup_lines") / words,
        "repeat_rate": F.col("n_repeat_words") / words,
    }


def usual_ranges(counts: DataFrame, least_rows: int, reach: float, accuracy: int = 1000) -> DataFrame:
    """The usual range of every rate for each ``(lang, source)``.

    Quartiles come from quantile sketches that tasks fill on their own and Spark
    merges, for pairs and for whole languages. The range goes ``reach`` times the
    distance between the quartiles (at least the rate's width in ``RATES``) beyond
    them. A pair with fewer than ``least_rows`` documents takes its language's.
    """
    sound = counts.where("not base_failed").select("lang", "source", *(c.alias(n) for n, c in _rates().items()))
    sketches = [F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.75)), F.lit(accuracy)).alias(n) for n in RATES]
    pairs = sound.groupBy("lang", "source").agg(F.count("*").alias("rows"), *sketches)
    langs = sound.groupBy(F.col("lang").alias("whole")).agg(F.struct(*sketches).alias("all"))

    def bounds(name: str) -> Column:
        own = F.when(F.col("rows") >= least_rows, F.col(name)).otherwise(F.col(f"all.{name}"))
        low, high = F.get(own, F.lit(0)), F.get(own, F.lit(1))
        step = F.greatest((high - low) * reach, F.lit(RATES[name]))
        return F.struct((low - step).alias("low"), (high + step).alias("high")).alias(name)

    joined = pairs.join(langs, F.col("lang").eqNullSafe(F.col("whole")))
    return joined.select(F.struct("lang", "source").alias("_group"), *(bounds(n).alias(f"_{n}") for n in RATES))


def quality_rules(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), least_rows: int = 200, reach: float = 3.0) -> DataFrame:
    """Judge every document against what is usual for its language and source.

    Returns the ``keep`` columns and, counted over the whole text: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one) and ``n_repeat_words`` (words in
    windows of three that the text has more than once). ``base_failed`` marks
    texts of fewer than 50 words and those of which over half is repeated; they
    are dropped and set no thresholds. Of the rest, ``kept`` are those with every
    rate in its usual range, upper ends only but for the length of words.

    A null text has no words. Null languages and sources are groups of their own.
    Result names replace columns of the same name.
    """
    kept = others(docs.select(*keep), (*RESULTS, "_lang", "_source"))
    counts = text_counts(docs, [F.struct(*kept).alias("_row"), "lang", "source"]).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    counts = stored(counts, "text-counts")
    ranges = usual_ranges(counts, least_rows, reach)
    usual = F.lit(True)
    for name, rate in _rates().items():
        usual = usual & (rate <= F.col(f"_{name}.high"))
        if name == "word_length":
            usual = usual & (rate >= F.col(f"_{name}.low"))
    same = F.col("lang").eqNullSafe(F.col("_group.lang")) & F.col("source").eqNullSafe(F.col("_group.source"))
    return counts.join(ranges, same, "left").select(
        "_row.*", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept")
    )
