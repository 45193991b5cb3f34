"""Cross-job invariants on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest
from pyspark.sql import functions as F

from estatelens.plans import batches as PB
from estatelens.plans import exports as PE
from estatelens.plans import listings as PL


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_attach_keeps_every_listed_row(spark, odd):
    links = PL.extract_flat_links(spark, odd).count() + PL.extract_complex_cards(spark, odd).count()
    attached = PL.attach_detail_pages(spark, odd)
    assert attached.count() == links
    assert attached.select("kind", "region", "page_num", "pos").distinct().count() == links
    errors = PL.record_errors(spark, odd)
    assert errors.count() == links
    missing_pages = attached.where(~F.col("has_page")).count()
    assert errors.where(F.array_contains("errors", "page")).count() == missing_pages


def test_dedupe_counts_reconcile(spark, odd):
    links = PL.extract_flat_links(spark, odd)
    dedup = PL.dedupe_flat_links(spark, odd)
    assert dedup.agg(F.sum("times_listed")).first()[0] == links.count()
    assert dedup.count() == links.select("url").distinct().count()


def test_missing_details_are_listed_and_unfetched(spark, odd):
    missing = PL.missing_detail_pages(spark, odd)
    attached = PL.attach_detail_pages(spark, odd)
    no_page = attached.where(~F.col("has_page")).select("url").distinct()
    assert sorted(r["url"] for r in missing.collect()) == sorted(r["url"] for r in no_page.collect())


def test_coverage_reconciles(spark, odd):
    cov = PL.crawl_coverage(spark, odd).collect()
    for r in cov:
        assert r["details_missing"] == r["links"] - r["details_ok"]
        assert 0 <= r["listed_fetched"] <= r["planned"]


def test_load_summary_totals(spark, odd):
    rows = PE.load_summary(spark, odd).collect()
    total = [r for r in rows if r["region"] is None and r["page_num"] is None]
    pages = [r for r in rows if r["page_num"] is not None]
    assert len(total) == 1
    assert total[0]["links"] == sum(r["links"] for r in pages)
    assert total[0]["pages"] == len(pages)


def test_resume_is_plan_minus_done(spark, odd):
    pending = {(r["region"], r["page_num"]) for r in PB.resume_flats_load(spark, odd).collect()}
    plan = {(r["region"], r["page_num"]) for r in PL.plan_flats_pages(spark, odd).collect()}
    assert pending <= plan
    done = plan - pending
    batches = {(r["region"], r["page_num"]) for r in PB.load_flat_batches(spark, odd).select("region", "page_num").collect()}
    assert batches & plan <= done
