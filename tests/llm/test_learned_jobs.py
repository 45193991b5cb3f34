"""Learned operators on held-out, made-up rows; benchmark search; and the whole pipeline."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatelens.llm import language, quality, toxicity
from estatelens.llm.decontamination import benchmark_overlap, common_in_order, without_benchmark
from tests.llm.rows import SCHEMA, frame, odd_documents, prose

LABELS = "doc_id long, toxic int, quality int"


def test_toxicity_needs_the_pair(spark):
    """Either word alone is harmless in these made-up rows; together they mark a text."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        found = [*prose(rng, 30).split(), *["grue"] * a, *["folk"] * b]
        rng.shuffle(found)
        rows.append((i, " ".join(found), "en", "s", 0))
        labels.append((i, int(a and b), 1))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)
    scored = toxicity.toxicity_scores(docs, docs, marks.where("doc_id >= 600")).where("doc_id < 600").collect()
    right = sum((r.score >= 0.5) == bool(labels[r.doc_id][1]) for r in scored)
    assert right >= 0.95 * len(scored)


def test_toxicity_needs_a_word_that_says_nothing_alone(spark):
    """In these made-up rows "folk" is as common in toxic texts as in others, and toxic only beside "grue"."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(4000):
        toxic, part = i % 2, rng.random()
        if toxic:
            marks = ["grue", "folk"] if part < 0.5 else ["vile"]
        else:
            marks = ["folk"] if part < 0.5 else ["grue"] if part < 0.7 else []
        found = [*prose(rng, 30).split(), *marks]
        rng.shuffle(found)
        rows.append((i, " ".join(found), "en", "s", int(marks == ["grue"])))
        labels.append((i, toxic, 1))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)
    scored = toxicity.toxicity_scores(docs, docs, marks.where("doc_id >= 1000"), keep=("doc_id", "n_chars")).where("doc_id < 1000").collect()
    assert sum((r.score >= 0.5) == bool(labels[r.doc_id][1]) for r in scored) >= 0.95 * len(scored)
    harmless = [r.score < 0.5 for r in scored if r.n_chars]
    assert sum(harmless) >= 0.8 * len(harmless)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1200):
        bad, n = i % 3 == 0, rng.choice([8, 60, 400])
        text = prose(rng, n)
        rows.append((i, text.replace(" ", " | ") if bad else text, "en", "s", 0))
        labels.append((i, 0, int(not bad)))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)
    scored = quality.quality_scores(docs, docs, marks.where("doc_id >= 400")).where("doc_id < 400").collect()
    assert sum((r.score >= 0.7) == bool(labels[r.doc_id][2]) for r in scored) >= 0.97 * len(scored)


def test_language_backs_off_to_characters(spark):
    rng = random.Random(3)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(40))
    rows = [(i, make("abcdeé") if i % 2 else make("vwxyzß"), "aa" if i % 2 else "zz", "s", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where("doc_id >= 100"))
    got = language.identify(docs, model, keep=("doc_id", "lang")).where("doc_id < 100").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    none = language.identify(frame(spark, [None, "", "12 !", "é"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in none] == ["und", "und", "und", "aa"]


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *(0 for _ in b)] if not row else row
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_subsequence_equals_table(spark):
    rng = random.Random(4)
    for _ in range(300):
        a, b = [[rng.randrange(6) for _ in range(rng.randrange(1, 20))] for _ in range(2)]
        places = {}
        for k, w in enumerate(a):
            places[w] = places.get(w, 0) | 1 << k
        assert common_in_order(places, len(a), b) == plain_common(a, b)


def test_benchmark_items_whole_and_reworded(spark):
    rng = random.Random(5)
    items = [prose(rng, rng.randrange(12, 70), 5000) for _ in range(40)]
    reworded = [" ".join(w if k % 5 else f"other{k}" for k, w in enumerate(t.split(), 1)) for t in items]
    clean = [prose(rng, 300, 5000) for _ in range(200)]
    around = lambda t: f"{prose(rng, 60, 5000)} {t} {prose(rng, 60, 5000)}"
    docs = frame(spark, [*map(around, items), *map(around, reworded), *clean])
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap(docs, bench).collect()}
    assert {(i, i) for i in range(40)} <= found
    assert len({(40 + i, i) for i in range(40)} & found) >= 34
    assert not {d for d, _ in found if d >= 80}
    left = without_benchmark(docs, bench)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.select("doc_id").collect()} >= set(range(80, 280))


def test_benchmark_items_reworded_with_rare_words(spark):
    rng = random.Random(7)
    items = [prose(rng, rng.randrange(20, 70)) for _ in range(40)]
    texts = []
    for i, item in enumerate(items):
        found = item.split()
        for k in rng.sample(range(len(found) - 5), int(0.35 * len(found))):
            found[k] = f"rare{i}x{k}"
        texts.append(f"{prose(rng, 60)} {' '.join(found)} {prose(rng, 60)}")
    clean = [prose(rng, 300) for _ in range(400)]
    bench = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap(frame(spark, [*texts, *clean]), bench).collect()}
    assert len({(i, i) for i in range(40)} & found) >= 39
    assert not {d for d, _ in found if d >= 40}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, rows):
    docs = odd_documents(spark).withColumns({"score": F.lit(1), "label": F.lit("x")})
    docs = docs if rows == "odd" else docs.limit(0)
    labels = spark.createDataFrame([(101, 1, 0), (102, 0, 1), (None, 1, 1), (3, None, None), (102, 1, 0)], LABELS)
    n = docs.count()
    for marks in (labels, labels.limit(0)):
        assert toxicity.toxicity_scores(docs, docs, marks, keep=("doc_id", "label")).count() == n
        assert quality.quality_scores(docs, docs, marks).count() == n
    assert language.identify(docs, language.fit(docs)).count() == n
    bench = spark.createDataFrame([(1, "p q r"), (1, None)], "item_id long, text string")
    for items in (bench, bench.limit(0)):
        assert benchmark_overlap(docs, items).where("in_order > 1").count() == 0


@pytest.mark.parametrize("rows", ["sample", "odd", "none"])
def test_pipeline(spark, sf001, rows):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = {"sample": docs, "odd": odd_documents(spark), "none": docs.limit(0)}[rows]
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        if name != "source mix":
            assert kept.columns == docs.columns
            assert kept.count() <= before
            before = kept.count()
        docs = kept
    assert (docs.count() > 0) == (rows != "none")
