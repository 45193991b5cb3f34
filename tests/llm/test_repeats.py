"""Repeated passages against a count of all windows, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estatelens.llm import queries, repeats
from estatelens.session import scratch_path
from tests.llm.rows import ODD_TEXTS, frame, odd_documents, prose


def plain_cut(texts):
    raw = [(t or "").encode() for t in texts]
    length = repeats.LENGTH
    often = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if often[r[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = [i for i in range(len(r)) if gone[i] and not (i and gone[i - 1])]
        out.append((sum(gone), len(runs), bytes(b for b, g in zip(r, gone, strict=True) if not g)))
    return out


def made_up(rng):
    shared = [prose(rng, n, 10**6) for n in (52, 60, 75, 150)]
    texts = list(ODD_TEXTS) + ["ab" * 600, "x" * 399, "x" * 401, "é" * 450]
    for _ in range(60):
        parts = [prose(rng, rng.randrange(1, 60), 10**6) for _ in range(3)]
        passage = rng.choice(shared)
        cut = rng.randrange(30)
        texts.append(" ".join([parts[0], passage[cut:], parts[1], rng.choice(shared), parts[2]]))
    texts += [texts[-1], texts[-2] + " tail", prose(rng, 500, 10**6)]
    return texts


@pytest.mark.parametrize("block", [2000, 5])
def test_cuts_equal_count_of_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts = made_up(random.Random(block))
    want = plain_cut(texts)
    got = {r.doc_id: r for r in repeats.without_repeats(frame(spark, texts)).collect()}
    for i in range(len(texts)):
        removed = sum(s.end - s.start for s in got[i].spans)
        assert (removed, len(got[i].spans), bytes(got[i].kept)) == want[i], i


def plain_word_cut(texts, n):
    """Words left when every window of ``n`` words that occurs more than once goes."""
    split = [(t or "").split() for t in texts]
    often = Counter(tuple(w[i : i + n]) for w in split for i in range(len(w) - n + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - n + 1) if often[tuple(w[i : i + n])] > 1 for k in range(n)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def test_short_passages_of_many_words(spark):
    rng = random.Random(8)
    letters = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    shared = {n: letters(n) for n in (50, 51, 60)}
    assert len(shared[51]) < 300
    texts = [f"{letters(30)} {shared[n]} {letters(30)}" for n in (50, 51, 60) for _ in range(2)]
    texts += [f"{letters(20)} {shared[51]}".replace(" ", "\n"), "a " * 70, letters(51), None, ""]
    # Two passages of 40 words that touch are no passage of 80.
    one, two = letters(40), letters(40)
    texts += [f"{one} {two}", f"{one} {letters(9)}", f"{letters(9)} {two}"]
    docs = frame(spark, texts)
    left = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect() if r.text}
    assert [left.get(i, []) for i in range(len(texts))] == plain_word_cut(texts, 51)


def test_query_reports_short_passages_of_many_words(spark):
    rng = random.Random(9)
    letters = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    short, few, long = letters(51), letters(50), letters(120)
    texts = [f"{letters(20)} {x} {letters(20)}" for x in (short, few, long) for _ in range(2)] + [letters(90), None, ""]
    base = scratch_path(spark, "tables")
    frame(spark, texts).write.parquet(f"{base}/documents.parquet")
    got = {r.doc_id: r for r in queries.repeated_passages(spark, base).collect()}
    assert len(got) == len(texts)
    passages = [(1, len(short))] * 2 + [(0, 0)] * 2 + [(1, len(long))] * 2 + [(0, 0)] * 3
    assert [(got[i].n_passages, got[i].n_passage_bytes) for i in range(len(texts))] == passages
    for i, (removed, spans, kept) in enumerate(plain_cut(texts)):
        want = (len(texts[i] or ""), removed, spans, hashlib.sha256(kept).hexdigest())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, rows):
    docs = odd_documents(spark).withColumns({"spans": F.lit(1), "gram": F.lit("x")})
    docs = docs if rows == "odd" else docs.limit(0)
    assert repeats.without_repeats(docs, keep=("doc_id", "gram")).count() == docs.count()
