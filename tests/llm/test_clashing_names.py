"""Columns of the caller come through every stage as they are, whatever they are called."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatelens.llm import language, mixing, near_duplicates, passages, repeats, tokens, toxicity
from tests.llm.rows import frame, prose

NAMES = ("_id", "_hash", "_text", "_spans", "_new", "_m", "group", "before", "_bin", "_deal", "_source", "_place", "row", "of", "id", "hash",
         "text_hash", "spans", "node", "bin", "deal", "place", "score2", "bands", "c0")


def documents(spark):
    import random

    rng = random.Random(4)
    texts = [prose(rng, 60, 10**6) for _ in range(6)] + [None, "", "short � one"]
    texts += [f"�{texts[0]} end", texts[1]]
    return frame(spark, texts).withColumns({name: F.concat(F.lit(f"{name}-"), "doc_id") for name in NAMES})


def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, toxic int, quality int")


STAGES = {
    "toxicity": lambda spark, docs: toxicity.without_toxic(docs, spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int")),
    "no labels": lambda spark, docs: toxicity.without_toxic(docs, no_labels(spark)),
    "near duplicates": lambda spark, docs: near_duplicates.one_of_each(docs),
    "repeats": lambda spark, docs: repeats.cut_texts(docs, corpus_pipeline.PASSAGE_WORDS),
    "mix": lambda spark, docs: mixing.take_copies(mixing.mix_sources(docs)),
    "language": lambda spark, docs: language.identify(docs, language.fit(docs), keep=tuple(docs.columns)),
    "passages": lambda spark, docs: passages.without_repeated_words(docs),
    "tokens": lambda spark, docs: tokens.count_tokens(docs, __import__("os").environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", keep=tuple(docs.columns)),
}


@pytest.mark.parametrize("stage", STAGES)
def test_columns_are_kept(spark, stage):
    rows = STAGES[stage](spark, documents(spark)).collect()
    assert rows
    for r in rows:
        # The results of cutting passages have names of their own.
        names = [n for n in NAMES if n in r]
        assert len(names) >= len(NAMES) - 1
        assert [r[n] for n in names] == [f"{n}-{r.doc_id}" for n in names]


def test_without_labels_all_documents_stay(spark):
    docs = documents(spark)
    assert toxicity.without_toxic(docs, no_labels(spark)).count() == docs.count()


def test_texts_without_words_stay_when_most_labels_are_toxic(spark):
    texts = ["awful words here"] * 40 + ["fine words there"] * 10 + [None, "", " \n"]
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(50)], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity.without_toxic(frame(spark, texts), labels).collect()}
    assert left >= {50, 51, 52} and not left & set(range(40))


def test_replacement_characters_stay_when_passages_go(spark):
    import random

    shared = prose(random.Random(6), 80, 10**6)
    left = {r.doc_id: r.text for r in repeats.cut_texts(frame(spark, [f"� one {shared}é", f"two {shared}è �"])).collect()}
    assert left == {0: "� one", 1: "two �"} or all("�" in t and "��" not in t for t in left.values())
