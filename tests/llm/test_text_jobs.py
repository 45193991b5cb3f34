"""Counting, mixing, archiving and rules against plain restatements on small rows."""

import base64
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import mixing, rules, tokens, warc
from estatelens.session import scratch_path
from tests.llm.rows import ODD_TEXTS, SCHEMA, frame, odd_documents, prose, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_token_counts_equal_plain_encoding(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(1)
    texts = [*ODD_TEXTS, prose(rng, 30_000), "no-blank" * 9000, "a  b\n\n c <|endoftext|> " * 4000, "don't 12 34 " * 5000, "x\u00a0 b \u2003  c\u3000 d\x1c e  \u0085 f" * 50]
    got = tokens.count_tokens(frame(spark, texts), TOKENIZER).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(plain.encode(text, add_special_tokens=False).ids)
    assert len(got) == len(texts)


def expected_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        total = sum(weight[s] for s in rest)
        over = [s for s in rest if left * weight[s] / total > most * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / total for s in rest}
        for s in over:
            full[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.choice([1, 5, 40, 300])), "en", rng.choice(["a", "a", "a", "b", "Z", "é", None]), 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, keep=("doc_id", "source")).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        assert r.size == len(words(rows[r.doc_id][1]))
        assert 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
    want = expected_targets(sizes, (5, 2, 1), 1.5, 2.0)
    for r in mixed:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2 * 300
    again = mixing.mix_sources(docs.repartition(7), keep=("doc_id",)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}


def test_copies_are_emitted_once_each(spark):
    mixed = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "doc_id long, copies long")
    assert sorted((r.doc_id, r.copy) for r in mixing.take_copies(mixed).collect()) == [(1, 1), (1, 2), (3, 1)]


def test_archive_round_trip(spark):
    page = "<html>ä</html>"
    rows = [(5, "u5", page), (3, "u3", page), (9, "u9\r\nX: y", None), (7, None, ""), (1, "u1", "<b>1</b>"), (4, "u4", page), (None, "n", page), (3, "u3b", page)]
    archive = warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_path(spark, "warc"))
    assert spark.read.parquet(archive.payloads).count() == 3
    records = warc.read_records(spark, archive)
    fields = ("WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest", "Content-Length")
    got = records.select("page_id", "payload", *(warc.header_field(f) for f in fields)).collect()
    assert Counter((r[0], bytes(r[1]).decode()) for r in got) == Counter((i, h or "") for i, _, h in rows)
    kinds = Counter((r[0], r[2], r[3]) for r in got)
    again = "<urn:page:3>"
    assert kinds == Counter(
        {(3, "response", None): 1, (3, "revisit", again): 1, (4, "revisit", again): 1, (5, "revisit", again): 1, (None, "revisit", again): 1,
         (7, "response", None): 1, (9, "revisit", "<urn:page:7>"): 1, (1, "response", None): 1}
    )
    for r in got:
        assert r[4] == "sha1:" + base64.b32encode(hashlib.sha1(bytes(r[1])).digest()).decode()
    for record in warc.warc_bytes(records).collect():
        head, block = bytes(record.warc).split(b"\r\n\r\n", 1)
        length = int(head.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
        assert block[length:] == b"\r\n\r\n"


def test_damaged_payload_ends_the_read(spark):
    archive = warc.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), scratch_path(spark, "warc"))
    bad = scratch_path(spark, "bad")
    spark.read.parquet(archive.payloads).withColumn("payload", F.lit(b"y")).write.parquet(bad)
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_records(spark, warc.Archive(bad, archive.records)).collect()


def plain_counts(text):
    found = [w.decode() for w in words(text)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_equal_plain_restatement(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randrange(400), 12) for _ in range(60)), "# a | b\n# a | b\n" * 30]
    for r in rules.quality_rules(frame(spark, texts)).collect():
        want = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_each_source(spark):
    rng = random.Random(4)
    plain = [(i, prose(rng, 200, 10**6), "en", "plain", 0) for i in range(300)]
    marked = [(1000 + i, " ".join(w + "#" for w in prose(rng, 200, 10**6).split()), "en", "code", 0) for i in range(300)]
    stray = [(5000, marked[0][1] + " z", "en", "plain", 0)]
    kept = {r.doc_id: r.kept for r in rules.quality_rules(spark.createDataFrame(plain + marked + stray, SCHEMA)).collect()}
    assert not kept.pop(5000)
    assert all(kept.values())


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_and_empty_tables(spark, rows):
    docs = odd_documents(spark)
    docs = docs.withColumns({"size": F.lit("x"), "kept": F.lit(1), "_text": F.lit(2)})
    docs = docs if rows == "odd" else docs.limit(0)
    n = docs.count()
    assert mixing.mix_sources(docs).count() == n
    assert rules.quality_rules(docs, keep=("doc_id", "kept", "size")).count() == n
    if os.path.exists(TOKENIZER):
        assert tokens.count_tokens(docs, TOKENIZER, keep=("doc_id", "size")).count() == n
