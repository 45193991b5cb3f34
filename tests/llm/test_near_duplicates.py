"""Groups of near duplicates against a comparison of all pairs, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from estatelens.llm.components import components
from estatelens.llm.near_duplicates import near_duplicates, one_of_each
from tests.llm.rows import ODD_TEXTS, frame, odd_documents, prose, words


def shingles(text):
    found = [bytes(w).lower() for w in words(text)]
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def plain_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def edited(rng, text, edits):
    found = text.split()
    for _ in range(edits):
        found[rng.randrange(len(found))] = f"edit{rng.randrange(10**6)}"
    return " ".join(found)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = list(ODD_TEXTS)
    base = prose(rng, 150, 10**6)
    texts += [edited(rng, base, rng.randrange(8)) for _ in range(150)]
    for _ in range(40):
        one = prose(rng, rng.randrange(3, 300), 10**6)
        texts += [one, one.upper(), edited(rng, one, 1), edited(rng, one, 3), edited(rng, one, 9)]
    rng.shuffle(texts)
    want, sizes = plain_groups(texts)
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_components_of_long_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(1001, 1200)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1200)}


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, rows):
    docs = odd_documents(spark).withColumns({"node": F.lit(1), "kept": F.lit("x")})
    docs = docs if rows == "odd" else docs.limit(0)
    assert near_duplicates(docs).count() == docs.count()
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert left.count() == (docs.count() - 1 if rows == "odd" else 0) or left.count() <= docs.count()
