"""Repeated passages of many words against a count of all windows, on made-up texts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm.passages import lengths, without_repeated_words
from tests.llm.rows import ODD_TEXTS, frame, odd_documents, prose


def plain_cut(texts, n):
    split = [(t or "").encode().split() for t in texts]
    often = Counter(tuple(w[i : i + n]) for w in split for i in range(len(w) - n + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - n + 1) if often[tuple(w[i : i + n])] > 1 for k in range(n)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("words", [35, 80, 5])
def test_cuts_equal_count_of_all_windows(spark, words):
    rng = random.Random(words)
    shared = [prose(rng, n, 10**6) for n in (words - 1, words, words + 1, 3 * words)]
    texts = [*ODD_TEXTS, "a " * 90, "a b " * 90, "b " * words, "A " * words, "é x " * 50]
    for _ in range(80):
        parts = [prose(rng, rng.randrange(1, 90), 10**6) for _ in range(3)]
        cut = rng.choice(shared).split()[rng.randrange(3) :]
        texts.append(rng.choice([" ", "\n", "\t "]).join([parts[0], *cut, parts[1], rng.choice(shared), parts[2]]))
    texts += [texts[-1]] * 30 + [texts[-2] + " tail", prose(rng, 500, 10**6)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_words(frame(spark, texts), words).collect()}
    assert [got[i] for i in range(len(texts))] == plain_cut(texts, words)


def test_lengths_at_most_double():
    for words in range(1, 400):
        found = lengths(words)
        assert found[-1] == words and all(a < b <= 2 * a for a, b in zip(found, found[1:], strict=False))


def test_odd_and_empty_tables(spark):
    clashing = {"row": F.lit("r"), "text_hash": F.lit("h"), "spans": F.lit("s"), "of": F.lit("o"), "kept": F.lit("old")}
    docs = odd_documents(spark).withColumns(clashing)
    found = without_repeated_words(docs)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "row", "text_hash", "spans", "of", "n_words", "n_removed", "kept"]
    rows = found.collect()
    assert len(rows) == docs.count()
    assert {(r.row, r.text_hash, r.spans, r.of) for r in rows} == {("r", "h", "s", "o")}
    assert all(r.n_removed == r.n_words == 60 for r in rows if r.doc_id == 101)
    assert without_repeated_words(docs.limit(0)).collect() == []
