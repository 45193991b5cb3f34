"""Sinks: snapshot round trip, keyed upsert and page batches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from estatelens.plans import exports
from estatelens.sinks import batches as SB
from estatelens.sinks import tables as ST


def test_snapshot_round_trip_keeps_empty_null_and_spaces(spark):
    # Values made up for the test, including separators, quotes and newlines.
    rows = [
        ("Moscow", "1", "", None, [" a ", "b"]),
        ("Moscow", "2", ' x, "y"\n z ', "tab\there", []),
        ("Kaluga", "3", "plain", "", None),
    ]
    df = spark.createDataFrame(rows, "region string, id string, a string, b string, errors array<string>")
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "out")
    for sep in (",", "\t"):
        ST.export_snapshot(df, path + sep.strip(), "20260301", sep=sep)
        back = ST.read_snapshot(spark, path + sep.strip(), df.columns, sep=sep)
        got = sorted(tuple(r[c] for c in ["region", "id", "a", "b", "errors", "snapshot_date"]) for r in back.collect())
        assert got == sorted(
            [
                ("Kaluga", "3", "plain", "", None, "20260301"),
                ("Moscow", "1", "", None, " a , b", "20260301"),
                ("Moscow", "2", ' x, "y"\n z ', "tab\there", "", "20260301"),
            ]
        )


def test_snapshot_overwrites_only_its_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "out")
    one = spark.createDataFrame([("Moscow", "1"), ("Kaluga", "2")], "region string, id string")
    ST.export_snapshot(one, path, "20260301")
    ST.export_snapshot(spark.createDataFrame([("Moscow", "9")], "region string, id string"), path, "20260301")
    ST.export_snapshot(spark.createDataFrame([("Moscow", "5")], "region string, id string"), path, "20260302")
    back = sorted(tuple(r) for r in ST.read_snapshot(spark, path, ["region", "id"]).select("region", "id", "snapshot_date").collect())
    assert back == [("Kaluga", "2", "20260301"), ("Moscow", "5", "20260302"), ("Moscow", "9", "20260301")]


def test_keyed_upsert_is_idempotent_and_newest_wins(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, version int, v string")
    second = spark.createDataFrame([("a", 2, "z"), ("b", 0, "old")], "k string, version int, v string")
    ST.keyed_table_upsert(first, path, "k", "version", 1)
    ST.keyed_table_upsert(second, path, "k", "version", 2)
    ST.keyed_table_upsert(second, path, "k", "version", 2)
    got = sorted(tuple(r) for r in ST.keyed_table_read(spark, path, "k", "version").select("k", "v").collect())
    assert got == [("a", "z"), ("b", "y")]


def test_page_batches_mark_empty_pages(spark):
    plan = spark.createDataFrame([("Moscow", 0), ("Moscow", 1)], "region string, page_num bigint")
    recs = spark.createDataFrame(
        [("Moscow", 0, 1, ("u2", "Квартира")), ("Moscow", 0, 0, ("u1", "Дом"))],
        "region string, page_num bigint, pos int, record struct<url:string,name:string>",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "b")
    SB.write_batches(SB.page_batches(plan, recs, "record"), path, ascii_only=True)
    raw = "".join(r["value"] for r in spark.read.text(path).collect())
    assert "\\u041a" in raw.lower() and raw.isascii()
    back = SB.read_batches(spark, path, "struct<url:string,name:string>")
    got = sorted((r["page_num"], [x["url"] for x in r["records"]]) for r in back.collect())
    assert got == [(0, ["u1", "u2"]), (1, [])]


def test_second_load_adds_only_missing_pages(spark):
    plan = spark.createDataFrame([("Moscow", 0), ("Moscow", 1), ("Kaluga", 0)], "region string, page_num bigint")
    recs = spark.createDataFrame([("Moscow", 0, 0, ("u1",)), ("Kaluga", 0, 0, ("u2",))], "region string, page_num bigint, pos int, record struct<url:string>")
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "b")
    SB.write_batches(SB.page_batches(plan.where("region = 'Moscow' and page_num = 0"), recs, "record"), path, ascii_only=True)
    for _ in range(2):
        SB.write_batches(SB.page_batches(plan, recs, "record"), path, ascii_only=True)
    back = SB.read_batches(spark, path, "struct<url:string>").collect()
    got = sorted((r["region"], r["page_num"], [x["url"] for x in r["records"]]) for r in back)
    assert got == [("Kaluga", 0, ["u2"]), ("Moscow", 0, ["u1"]), ("Moscow", 1, [])]


def test_snapshot_keeps_text_that_reads_like_its_null_marker(spark):
    # Values made up for the test.
    rows = [("Moscow", "\\N"), ("Moscow", "\\\\N"), ("Moscow", None), ("Moscow", "N"), ("Moscow", "a\\N")]
    df = spark.createDataFrame(rows, "region string, a string")
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "out")
    ST.export_snapshot(df, path, "20260301")
    back = ST.read_snapshot(spark, path, df.columns)
    assert sorted(str(r["a"]) for r in back.collect()) == sorted(str(a) for _, a in rows)
    ST.check_snapshot(df, back)
    with pytest.raises(ValueError):
        ST.check_snapshot(df.union(df.limit(1)), back)


def test_damaged_complex_snapshot_is_noticed(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    assert exports.export_complex_snapshots(spark, base, "20240102").count() > 0
    read = exports.ST.read_snapshot
    monkeypatch.setattr(exports.ST, "read_snapshot", lambda *a, **b: read(*a, **b).withColumn("pos", F.lit("damaged")))
    with pytest.raises(ValueError, match="differs"):
        exports.export_complex_snapshots(spark, base, "20240102")
