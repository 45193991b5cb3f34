"""Jobs that publish tables: dated snapshots, JSON page batches, the load
summary and the daily flat diff. Each writes to a path it is given (or a
fresh folder under the session's checkpoint location) and returns what it
wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import flats as FL
from estatelens.operators import listings as L
from estatelens.plans import complexes as PC
from estatelens.plans import flats as PF
from estatelens.plans import listings as PL
from estatelens.session import ensure_checkpoint_dir, scratch_path
from estatelens.sinks import batches as SB
from estatelens.sinks import tables as ST
from estatelens.sources import tables as S


def _today() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")


def export_flat_snapshots(
    spark: SparkSession, base_dir: str, snapshot_date: str | None = None, path: str | None = None
) -> DataFrame:
    """The flats table as one dated CSV snapshot per region, read back and compared."""
    ensure_checkpoint_dir(spark)
    snapshot_date = snapshot_date or _today()
    path = path or scratch_path(spark, "flat_snapshots")
    table = PF.build_flats_table(spark, base_dir)
    ST.export_snapshot(table, path, snapshot_date, sep=",")
    back = ST.read_snapshot(spark, path, table.columns, sep=",").where(F.col("snapshot_date") == snapshot_date)
    ST.check_snapshot(table, back)
    return back


def export_complex_snapshots(
    spark: SparkSession, base_dir: str, snapshot_date: str | None = None, path: str | None = None
) -> DataFrame:
    """The complexes table as one dated tab-separated snapshot per region, read back and compared."""
    ensure_checkpoint_dir(spark)
    snapshot_date = snapshot_date or _today()
    path = path or scratch_path(spark, "complex_snapshots")
    built, once = PC.build_complexes_table(spark, base_dir), scratch_path(spark, "complexes_table")
    ST.save_table(built, once)
    table = spark.read.schema(built.schema).parquet(once)  # so that comparing does not parse the pages again
    ST.export_snapshot(table, path, snapshot_date, sep="\t")
    back = ST.read_snapshot(spark, path, table.columns, sep="\t").where(F.col("snapshot_date") == snapshot_date)
    ST.check_snapshot(table, back)
    return back


def publish_catalog_tables(
    spark: SparkSession, base_dir: str, database: str = "estatelens", suffix: str | None = None, location: str | None = None
) -> DataFrame:
    """Publish the flats and the complexes table by name, and count their rows and links per region.

    The tables are ``data_flats_<suffix>`` and ``data_jk_<suffix>``; the suffix is
    today's date if not given. Tables of the same names are replaced, others stay. A
    database that is missing is created at ``location``, or in a new shared folder.
    """
    ensure_checkpoint_dir(spark)
    suffix, location = suffix or _today(), location or scratch_path(spark, database)
    counts = []
    for dataset, table, link in (
        ("flats", PF.build_flats_table(spark, base_dir), "url"),
        ("jk", PC.build_complexes_table(spark, base_dir), "Ssylka"),
    ):
        name = ST.save_catalog_table(table, database, f"data_{dataset}_{suffix}", location)
        published = ST.read_catalog_table(spark, database, f"data_{dataset}_{suffix}")
        counts.append(
            published.groupBy("region")
            .agg(F.count("*").alias("n_rows"), F.count_distinct(link).alias("n_links"))
            .select(F.lit(dataset).alias("dataset"), "region", F.lit(name).alias("table_name"), "n_rows", "n_links")
        )
    return counts[0].unionByName(counts[1])


def write_flat_batches(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Flat records (label -> value map) as one JSON batch per planned listing
    page, ASCII-escaped; read back as page, record count and record urls."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    plan = L.plan_flats_pages(fetched, regions)
    links = L.extract_flat_links(fetched, regions).join(plan.select("region", "page_num"), ["region", "page_num"], "left_semi")
    details = FL.with_merged_fields(FL.flat_details(fetched))
    recs = links.join(details.select("url", "fields"), "url").select("region", "page_num", "pos", F.struct("url", "fields").alias("record"))
    path = path or scratch_path(spark, "flat_batches")
    SB.write_batches(SB.page_batches(plan, recs, "record"), path, ascii_only=True)
    back = SB.read_batches(spark, path, "struct<url:string,fields:map<string,array<string>>>")
    return back.select(
        "region",
        "page_num",
        F.size("records").cast("bigint").alias("n_records"),
        F.array_sort(F.transform("records", lambda r: r["url"])).alias("urls"),
    )


def write_complex_batches(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Complex records as one JSON batch per planned listing page, raw UTF-8;
    read back as page, record count and sorted links."""
    ensure_checkpoint_dir(spark)
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    plan = L.plan_complexes_pages(fetched, regions)
    table = PC.build_complexes_table(spark, base_dir)
    cols = [c for c in table.columns if c not in ("region", "page_num", "pos")]
    recs = table.select("region", "page_num", "pos", F.struct(*cols).alias("record"))
    path = path or scratch_path(spark, "complex_batches")
    SB.write_batches(SB.page_batches(plan, recs, "record"), path, ascii_only=False)
    record_type = recs.schema["record"].dataType.simpleString()
    back = SB.read_batches(spark, path, record_type)
    return back.select(
        "region",
        "page_num",
        F.size("records").cast("bigint").alias("n_records"),
        F.array_sort(F.filter(F.transform("records", lambda r: r["Ssylka"]), lambda x: x.isNotNull())).alias("links"),
    )


def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and records per planned flats page, per region and overall."""
    ensure_checkpoint_dir(spark)
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    plan = L.plan_flats_pages(fetched, regions).select("region", "page_num")
    rows = PF.build_flats_frame(fetched, regions).select("region", "page_num", "errors")
    per_page = rows.groupBy("region", "page_num").agg(
        F.count("*").alias("links"), F.count_if(F.size("errors") == 0).alias("records")
    )
    joined = plan.join(per_page, ["region", "page_num"], "left")
    return joined.rollup("region", "page_num").agg(
        F.count("*").alias("pages"),
        F.coalesce(F.sum("links"), F.lit(0)).cast("bigint").alias("links"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
    ).select("region", "page_num", "pages", "links", "records")


def flat_snapshot_diff(
    spark: SparkSession, base_dir: str, day: dt.date | None = None, path: str | None = None
) -> DataFrame:
    """Flats new or repriced between the snapshots at the start of ``day``
    and of the next day, written as a table partitioned by snapshot date.
    ``day`` defaults to the last day with fetches."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    day = day or PF.last_fetch_day(fetched)
    diff = PF.flat_snapshot_diff_frame(fetched, regions, day)
    path = path or scratch_path(spark, "flat_snapshot_diff")
    (
        diff.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .where(F.col("snapshot_date") == F.lit(day.isoformat()).cast("date"))
        .select("url", "region", "change", "old_price", "new_price")
    )


# Reference SQL (DuckDB) for the load summary: planned pages, their links and
# the links whose page has both required blocks, rolled up by region.
LOAD_SUMMARY_SQL = f"""
WITH plan AS ({PL.PLAN_FLATS_PAGES_SQL}),
links AS ({PL.EXTRACT_FLAT_LINKS_SQL}),
{PF._FLAT_PAGES_CTE},
planned_links AS (SELECT k.region, k.page_num, k.url FROM links k SEMI JOIN plan p USING (region, page_num)),
complete AS (
    SELECT url, contains(html, '<div id="info-about">') AND contains(html, '<div id="bottom-text">') AS good
    FROM latest
),
per_page AS (
    SELECT l.region, l.page_num, count(*) AS links, count(*) FILTER (WHERE coalesce(c.good, false)) AS records
    FROM planned_links l LEFT JOIN complete c USING (url) GROUP BY l.region, l.page_num
),
joined AS (
    SELECT p.region, p.page_num, pp.links, pp.records FROM plan p LEFT JOIN per_page pp USING (region, page_num)
)
SELECT region, page_num, count(*) AS pages, CAST(coalesce(sum(links), 0) AS BIGINT) AS links,
    CAST(coalesce(sum(records), 0) AS BIGINT) AS records
FROM joined GROUP BY ROLLUP (region, page_num)
"""

# Reference SQL (DuckDB) for what the batch writers read back: per planned
# page, the records written and their sorted urls or links.
WRITE_FLAT_BATCHES_SQL = f"""
WITH plan AS ({PL.PLAN_FLATS_PAGES_SQL}),
links AS ({PL.EXTRACT_FLAT_LINKS_SQL}),
{PF._FLAT_PAGES_CTE},
written AS (
    SELECT k.region, k.page_num, k.url FROM links k
    SEMI JOIN plan p USING (region, page_num) SEMI JOIN latest l USING (url)
)
SELECT p.region, p.page_num, count(w.url) AS n_records,
    coalesce(list_sort(list(w.url) FILTER (WHERE w.url IS NOT NULL)), []) AS urls
FROM plan p LEFT JOIN written w USING (region, page_num) GROUP BY p.region, p.page_num
"""

WRITE_COMPLEX_BATCHES_SQL = f"""
WITH plan AS ({PL.PLAN_COMPLEXES_PAGES_SQL}),
cards AS ({PL.EXTRACT_COMPLEX_CARDS_SQL}),
written AS (SELECT c.region, c.page_num, c.link FROM cards c SEMI JOIN plan p USING (region, page_num))
SELECT p.region, p.page_num, count(w.page_num) AS n_records,
    coalesce(list_sort(list(w.link) FILTER (WHERE w.link IS NOT NULL)), []) AS links
FROM plan p LEFT JOIN written w USING (region, page_num) GROUP BY p.region, p.page_num
"""

PUBLISH_CATALOG_TABLES_SQL = f"""
WITH links AS (
    SELECT 'flats' AS dataset, k.region, k.url AS link FROM ({PL.EXTRACT_FLAT_LINKS_SQL}) k
    SEMI JOIN ({PL.PLAN_FLATS_PAGES_SQL}) p ON p.region = k.region AND p.page_num = k.page_num
    UNION ALL
    SELECT 'jk', c.region, c.link FROM ({PL.EXTRACT_COMPLEX_CARDS_SQL}) c
    SEMI JOIN ({PL.PLAN_COMPLEXES_PAGES_SQL}) p ON p.region = c.region AND p.page_num = c.page_num
)
SELECT dataset, region, 'estatelens.data_' || dataset || '_' || strftime(now() AT TIME ZONE 'UTC', '%Y%m%d') AS table_name,
    count(*) AS n_rows, count(DISTINCT link) AS n_links
FROM links GROUP BY dataset, region
"""
