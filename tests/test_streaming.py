"""Streams stopped midway and resumed give the same final table as a batch run."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from estatelens.operators import batches as B
from estatelens.operators.pages import with_region
from estatelens.sinks.tables import compact_keyed_table
from estatelens.sources import tables as S
from estatelens.streaming import batch_refresh as BR
from estatelens.streaming import common
from estatelens.streaming import fetch_log as FLOG


def _split_into_files(src: str, out_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_fetch_status_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    staging = os.path.join(work, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    files = _split_into_files(S.table_path(sf001, S.FETCHED_PAGES), staging, 4)
    regions = S.site_regions(spark, sf001)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for f in files[:2]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    FLOG.run_fetch_status_by_hour(spark, incoming, regions, table, ckpt)
    for f in files[2:]:
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
    got = FLOG.run_fetch_status_by_hour(spark, incoming, regions, table, ckpt)
    fetched = S.fetched_pages(spark, sf001).dropDuplicates(["page_id"])
    expect = (
        with_region(fetched, regions)
        .groupBy("region", FLOG.hour_start(F.col("fetched_at")).alias("hour_start"), "http_status")
        .agg(F.count("*").alias("fetches"))
    )
    cols = ["region", "hour_start", "http_status", "fetches"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, expect.select(cols).collect()), key=repr
    )


def test_flat_refresh_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    staging = os.path.join(work, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    files = _split_into_files(S.table_path(sf001, S.FLAT_BATCH_FILES), staging, 2)
    table, quarantine, ckpt = (os.path.join(work, x) for x in ("table", "quarantine", "ckpt"))
    os.rename(files[0], os.path.join(incoming, "a.parquet"))
    BR.run_batch_refresh(spark, incoming, "flat", table, quarantine, ckpt)
    os.rename(files[1], os.path.join(incoming, "b.parquet"))
    BR.run_batch_refresh(spark, incoming, "flat", table, quarantine, ckpt)
    got = BR.current_flat_records(spark, table)
    loadable = S.flat_batch_files(spark, sf001).where(B.is_loadable(F.col("content")))
    expect = B.flat_records(B.latest_versions(loadable)).select("region", "page_num", "fields")

    def rows(df):
        return sorted((r["region"], r["page_num"], sorted(r["fields"].items())) for r in df.collect())

    assert rows(got) == rows(expect)


def test_latest_prices_and_polls_restart_equal_batch(spark, sf001):
    from estatelens.operators import pages as P
    from estatelens.plans import flats as PF

    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    staging = os.path.join(work, "staging")
    os.makedirs(incoming)
    os.makedirs(staging)
    files = _split_into_files(S.table_path(sf001, S.FETCHED_PAGES), staging, 3)
    regions = S.site_regions(spark, sf001)
    prices_t, prices_c = os.path.join(work, "prices"), os.path.join(work, "prices-ckpt")
    polls_t, polls_c = os.path.join(work, "polls"), os.path.join(work, "polls-ckpt")
    for i, f in enumerate(files):
        os.rename(f, os.path.join(incoming, os.path.basename(f)))
        prices = FLOG.run_latest_flat_prices(spark, incoming, prices_t, prices_c)
        monitor = FLOG.run_site_total_monitor(spark, incoming, regions, polls_t, polls_c)
    fetched = S.fetched_pages(spark, sf001)
    batch_prices = PF._fetch_prices(fetched)
    latest = batch_prices.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "price", "per_m2"), F.struct("fetched_at", "page_id")).alias("r")
    ).select("url", "r.*")
    cols = ["url", "page_id", "fetched_at", "price", "per_m2"]
    assert sorted(map(tuple, prices.select(cols).collect())) == sorted(map(tuple, latest.select(cols).collect()))
    polls = FLOG.poll_totals(fetched, regions).dropDuplicates(["page_id"])
    expect = FLOG.site_total_summary(polls)
    assert sorted(map(tuple, monitor.collect()), key=repr) == sorted(map(tuple, expect.collect()), key=repr)
    assert P.latest_pages(fetched).count() > 0


def test_small_batches_and_compacted_logs_equal_one_batch(spark, sf001, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    parts = _split_into_files(S.table_path(sf001, S.FETCHED_PAGES), incoming, 4)
    tables = [os.path.join(work, x) for x in ("one", "many", "compacted")]
    want = FLOG.run_latest_flat_prices(spark, incoming, tables[0], os.path.join(work, "progress-one"))
    monkeypatch.setattr(common, "BATCH_BYTES", 1)
    got = FLOG.run_latest_flat_prices(spark, incoming, tables[1], os.path.join(work, "progress-many"))
    assert spark.read.parquet(tables[1]).select("_batch").distinct().count() == len(parts)
    assert sorted(got.collect()) == sorted(want.collect())
    compact_keyed_table(spark, tables[1], tables[2], "url", "version")
    assert spark.read.parquet(tables[2]).count() == want.count()
    assert sorted(FLOG.run_latest_flat_prices(spark, incoming, tables[2], os.path.join(work, "progress-many")).collect()) == sorted(want.collect())


def test_compacted_record_log_reads_alike(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    table, quarantine, progress, compacted = (os.path.join(work, x) for x in ("table", "quarantine", "progress", "compacted"))
    BR.run_batch_refresh(spark, S.table_path(sf001, S.FLAT_BATCH_FILES), "flat", table, quarantine, progress)
    BR.compact_records(spark, table, compacted)
    read = lambda path: sorted(map(repr, BR.current_flat_records(spark, path).collect()))
    assert read(compacted) == read(table)
    log = spark.read.parquet(compacted)
    assert log.select("path").distinct().count() == log.select("path", "version").distinct().count()
