"""Operators checked against brute-force versions on small made-up rows."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.operators.series import consecutive_pairs
from estatelens.operators.similarity import near_duplicate_pairs
from estatelens.operators.topk import top_k_per_group


def test_pair_by_position_last_wins(spark):
    df = spark.createDataFrame([(["a", "b", "a", "c"], ["1", "2", "3"])], "l array<string>, v array<string>")
    got = df.select(N.pair_by_position(F.col("l"), F.col("v")).alias("p")).collect()[0]["p"]
    assert [(e["label"], e["value"]) for e in got] == [("b", "2"), ("a", "3")]


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    base = [" ".join(rnd.choice(vocab) for _ in range(40)) for _ in range(4)]
    docs = []
    for i in range(40):
        words = base[i % 4].split()
        for _ in range(rnd.randint(0, 4)):
            words[rnd.randrange(len(words))] = rnd.choice(vocab)
        docs.append((f"u{i:02d}", " ".join(words)))
    docs += [("u90", "too short"), ("u91", None), ("u92", base[0]), ("u93", base[0].upper())]
    df = spark.createDataFrame(docs, "url string, text string")
    got = {
        (r["id_a"], r["id_b"]): r["similarity"]
        for r in near_duplicate_pairs(df, "url", "text", 0.9).collect()
    }
    expect = {}
    sets = {u: _shingles(t) for u, t in docs if t and len(t.split()) >= 3}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            expect[(a, b)] = j
    assert set(got) == set(expect)
    for k, j in expect.items():
        assert abs(got[k] - j) < 1e-12


def test_consecutive_pairs_match_window(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else f"k{i % 7}"
        rows.append((key, base + dt.timedelta(minutes=rnd.randint(0, 6000)), i, rnd.randint(1, 4)))
    rows.append(rows[0][:2] + (1000, 9))  # same time as another row: order falls to the id
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, price long")
    got = sorted(
        (r["k"], r["prev"]["id"], r["cur"]["id"])
        for r in consecutive_pairs(df, "k", "ts", "id", ["price"]).collect()
    )
    expect = []
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expect += [(key, a[2], b[2]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(expect)


def test_top_k_matches_sort(spark):
    rnd = random.Random(9)
    rows = [("big" if i % 2 else f"g{i % 5}", i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    got = sorted(
        (r["g"], r["rank"], r["id"])
        for r in top_k_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 10, salt_buckets=8).collect()
    )
    expect = []
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expect += [(g, i + 1, r[1]) for i, r in enumerate(seq)]
    assert got == sorted(expect)
