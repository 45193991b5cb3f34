"""The corpus operators applied to the standard tables.

Every function takes ``(spark, sf_dir)``, where ``sf_dir`` holds the tables
``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations``, and covers all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import conversations, decontamination, language, mixing, near_duplicates, passages, quality, repeats, rules, tokens, toxicity, warc, whitening
from estatelens.llm.frames import in_fold
from estatelens.session import scratch_path
from estatelens.sources.tables import read_table


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokens.count_tokens(read_table(spark, sf_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    mixed = mixing.mix_sources(read_table(spark, sf_dir, "documents"), keep=("doc_id",))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record."""
    archive = warc.write_archive(read_table(spark, sf_dir, "pages"), scratch_path(spark, "web-archive"))
    refers = F.regexp_extract(warc.header_field("WARC-Refers-To"), r"^<urn:page:(-?\d+)>$", 1)
    return warc.read_records(spark, archive).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return rules.quality_rules(read_table(spark, sf_dir, "documents"))


def _judged(scored: DataFrame, folds: int, fold: int, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(F.col("doc_id"), folds, fold).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    learn = labels.where(~in_fold(F.col("doc_id"), 5, 0))
    return _judged(toxicity.toxicity_scores(docs, docs, learn), 5, 0, 0.5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    learn = labels.where(~in_fold(F.col("doc_id"), 4, 2))
    return _judged(quality.quality_scores(docs, docs, learn), 4, 2, 0.7)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = language.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and the one that stays."""
    found = near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is cut from every document because it also stands elsewhere.

    ``n_passages`` and ``n_passage_bytes`` tell how much of the text is in repeated
    passages of many words, which may be too short in bytes to be cut.
    """
    docs = read_table(spark, sf_dir, "documents")
    cut = repeats.without_repeats(docs, words=repeats.PASSAGE_WORDS, cut_words=False)
    removed, in_passages = (
        F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]) for spans in ("spans", "word_spans")
    )
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.size("word_spans").cast("long").alias("n_passages"),
        in_passages.alias("n_passage_bytes"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or reworded."""
    found = decontamination.benchmark_overlap(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "item_id", "cosine", "in_order", "answered")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on up to 16 leading components of equal variance."""
    return whitening.whitened(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"))


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Faults of every conversation, after damage done on purpose, and the cheapest way to repair them."""
    return conversations.repaired(conversations.damaged(read_table(spark, sf_dir, "conversations")))


def repeated_word_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document also stand elsewhere in a passage of 35, and what is left without them."""
    cut = passages.without_repeated_words(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
