"""What the next crawl should fetch, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import listings as L
from estatelens.operators.ranking import numbered
from estatelens.plans import listings as PL
from estatelens.session import ensure_checkpoint_dir
from estatelens.sources import tables as S

#: Kinds of pages; of several that name a page the first counts.
KINDS = ("count", "listing", "detail")


def wanted_pages(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """``region, url, kind`` of the count page, every planned listing page and every listed detail page, once each."""
    page = lambda df, path: df.select("region", F.concat("root_url", F.lit(path)).alias("url"))
    plans = [f(fetched, regions).select("region", "url") for f in (L.plan_flats_pages, L.plan_complexes_pages)]
    listings = plans[0].unionByName(plans[1]).unionByName(page(regions.where("lists_complexes"), "/buildings/?Building_page=1"))
    sources = (page(regions, "/new-flats/"), listings, PL.listed_detail_links(fetched, regions).select("region", "url"))
    found = [df.withColumn("turn", F.lit(i)) for i, df in enumerate(sources)]
    every = found[0].unionByName(found[1]).unionByName(found[2]).where("url is not null")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.min("turn") + 1)
    return every.groupBy("region", "url").agg(kind.alias("kind"))


def fetch_record(fetched: DataFrame) -> DataFrame:
    """Per url the time of its last successful fetch, and how many have failed since."""
    good = (F.col("http_status") == 200) & F.col("html").isNotNull()
    fetches = fetched.select("url", "page_id", "fetched_at", F.coalesce(good, F.lit(False)).alias("good"))
    last = fetches.groupBy("url").agg(F.max(F.when(F.col("good"), F.col("fetched_at"))).alias("last_ok_at"))
    since = fetches.where("not good").join(last, "url").where("last_ok_at is null or fetched_at > last_ok_at")
    return last.join(since.groupBy("url").agg(F.count_distinct("page_id").alias("failures")), "url", "left")


def plan_next_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages that the next crawl has to fetch, per region: missing ones first, then the oldest.

    A crawl that is stopped early has then fetched what was needed most.
    """
    ensure_checkpoint_dir(spark)
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    pages = wanted_pages(fetched, regions).join(fetch_record(fetched), "url", "left").withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
    order = [F.col("last_ok_at").asc_nulls_first(), F.col("failures").asc(), F.col("url").asc()]
    return numbered(pages, "region", order, "place").select("region", "place", "url", "kind", "last_ok_at", "failures")


# Reference SQL (DuckDB) with one sort per region.
PLAN_NEXT_CRAWL_SQL = f"""
WITH named AS (
    SELECT region, root_url || '/new-flats/' AS url, 0 AS turn FROM site_regions
    UNION ALL SELECT region, url, 1 FROM ({PL.PLAN_FLATS_PAGES_SQL})
    UNION ALL SELECT region, url, 1 FROM ({PL.PLAN_COMPLEXES_PAGES_SQL})
    UNION ALL SELECT region, root_url || '/buildings/?Building_page=1', 1 FROM site_regions WHERE lists_complexes
    UNION ALL SELECT region, url, 2 FROM ({PL.EXTRACT_FLAT_LINKS_SQL})
    UNION ALL SELECT region, url, 2 FROM ({PL.EXTRACT_COMPLEX_CARDS_SQL})
),
pages AS (SELECT region, url, min(turn) AS turn FROM named WHERE url IS NOT NULL GROUP BY region, url),
f AS (SELECT DISTINCT url, page_id, fetched_at, coalesce(http_status = 200 AND html IS NOT NULL, false) AS good FROM fetched_pages),
last AS (SELECT url, max(fetched_at) FILTER (WHERE good) AS last_ok_at FROM f GROUP BY url),
failed AS (
    SELECT url, count(DISTINCT page_id) AS failures FROM f JOIN last USING (url)
    WHERE NOT good AND (last_ok_at IS NULL OR fetched_at > last_ok_at) GROUP BY url
)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY last_ok_at NULLS FIRST, coalesce(failures, 0), url) AS place, url,
    ['count', 'listing', 'detail'][turn + 1] AS kind, last_ok_at, coalesce(failures, 0) AS failures
FROM pages LEFT JOIN last USING (url) LEFT JOIN failed USING (url)
"""
