"""Streaming jobs as runnable entry points.

Each job streams its input table until caught up (``availableNow``), into a
result table and checkpoint under the session's checkpoint location unless
paths are given, and returns the final table. Run it again with the same
paths to pick up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import batches as B
from estatelens.operators import complexes as C
from estatelens.plans import flats as PF
from estatelens.plans.batches import flatten_complex_frame
from estatelens.session import scratch_path
from estatelens.sources import tables as S
from estatelens.streaming import batch_refresh as BR
from estatelens.streaming import fetch_log as FLOG


#: Keys of complex records that the refreshed table always has as text columns.
COMPLEX_TEXTS = (B.NAME_KEY, B.LINK_KEY, B.WHITE_KEY, B.BLACK_KEY, C.METRO, B.SALES_KEY)


def _paths(spark: SparkSession, name: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    return table or scratch_path(spark, f"{name}-table"), checkpoint or scratch_path(spark, f"{name}-checkpoint")


def stream_fetch_status_by_hour(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Fetches per region, UTC hour and HTTP status, kept current as the fetch log streams in."""
    table, checkpoint = _paths(spark, "fetch_status_by_hour", table, checkpoint)
    source = S.table_path(base_dir, S.FETCHED_PAGES)
    return FLOG.run_fetch_status_by_hour(spark, source, S.site_regions(spark, base_dir), table, checkpoint)


def stream_latest_flat_prices(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each flat's current asking price, upserted as fetched pages stream in."""
    table, checkpoint = _paths(spark, "latest_flat_prices", table, checkpoint)
    return FLOG.run_latest_flat_prices(spark, S.table_path(base_dir, S.FETCHED_PAGES), table, checkpoint)


def stream_site_total_monitor(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Site-wide flat totals each region reports on its polled count page."""
    table, checkpoint = _paths(spark, "site_total_polls", table, checkpoint)
    source = S.table_path(base_dir, S.FETCHED_PAGES)
    return FLOG.run_site_total_monitor(spark, source, S.site_regions(spark, base_dir), table, checkpoint)


def refresh_flats_from_batches(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Raw flat records table kept current as flat batch files arrive."""
    table, checkpoint = _paths(spark, "flat_records", table, checkpoint)
    quarantine = table.rstrip("/") + "-quarantine"
    BR.run_batch_refresh(spark, S.table_path(base_dir, S.FLAT_BATCH_FILES), "flat", table, quarantine, checkpoint)
    return BR.current_flat_records(spark, table)


def refresh_complexes_from_batches(
    spark: SparkSession, base_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Wide complexes table kept current as complex batch files arrive."""
    table, checkpoint = _paths(spark, "complex_records", table, checkpoint)
    quarantine = table.rstrip("/") + "-quarantine"
    BR.run_batch_refresh(
        spark, S.table_path(base_dir, S.COMPLEX_BATCH_FILES), "complex", table, quarantine, checkpoint
    )
    records = BR.current_complex_records(spark, table)
    return flatten_complex_frame(records, ["region", "page_num"], COMPLEX_TEXTS)


# Reference SQL (DuckDB): the final tables the streams converge to, computed
# in one batch over the whole fetch log.

STREAM_FETCH_STATUS_BY_HOUR_SQL = """
WITH f AS (SELECT DISTINCT page_id, url, fetched_at, http_status FROM fetched_pages),
t AS (SELECT f.*, r.region FROM f LEFT JOIN site_regions r ON starts_with(f.url, r.root_url || '/'))
SELECT region, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, http_status,
    count(*) AS fetches
FROM t GROUP BY ALL
"""

STREAM_LATEST_FLAT_PRICES_SQL = f"""
WITH {PF.flat_fields_cte("latest")}
SELECT url, page_id, fetched_at,
    CASE WHEN price IS NOT NULL THEN total END AS price,
    CASE WHEN price IS NOT NULL THEN ppm END AS per_m2
FROM priced
"""

STREAM_SITE_TOTAL_MONITOR_SQL = """
WITH p AS (
    SELECT DISTINCT f.page_id, f.fetched_at, r.region, f.html
    FROM fetched_pages f JOIN site_regions r ON f.url = r.root_url || '/new-flats/'
    WHERE f.http_status = 200 AND f.html IS NOT NULL
),
t AS (
    SELECT region, page_id, fetched_at, TRY_CAST(replace(replace(
        regexp_extract_all(html, '<span class="count">([^<]*)</span>', 1)[2], ' ', ''), chr(160), '') AS BIGINT) AS total
    FROM p
)
SELECT region, count(*) AS polls, count(total) AS valid, min(total) AS min_total, max(total) AS max_total,
    arg_max(fetched_at, (fetched_at, page_id)) FILTER (WHERE total IS NOT NULL) AS latest_at,
    arg_max(total, (fetched_at, page_id)) FILTER (WHERE total IS NOT NULL) AS latest_total
FROM t GROUP BY region
"""
