"""Finish stopped loads in their own batch folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import batches as B
from estatelens.operators import complexes as C
from estatelens.operators import flats as FL
from estatelens.operators import listings as L
from estatelens.plans import batches as PB
from estatelens.plans import complexes as PC
from estatelens.plans import flats as PF
from estatelens.plans import listings as PL
from estatelens.session import ensure_checkpoint_dir, scratch_path
from estatelens.sinks.batches import page_batches
from estatelens.sinks.page_folder import read_pages, write_pages
from estatelens.sources import tables as S


def land_batches(files: DataFrame, pattern: str, folder: str) -> None:
    """Put the latest version of each batch file into a load's folder, as it is, torn ones included."""
    region, page = B.path_parts(F.col("path"), pattern)
    pages = B.latest_versions(files).select(region.alias("region"), page.alias("page_num"), "content")
    write_pages(pages.where("region is not null"), folder)


def finish_load(folder: str, plan: DataFrame, records: DataFrame, ascii_only: bool) -> DataFrame:
    """Add the planned pages that the folder lacks, and return the pages that had landed before.

    ``plan`` has ``region, page_num``, ``records`` also ``pos`` and ``record``. A page has
    landed if its batch is a JSON array of objects, an empty one included; it stays as it
    is. Torn batches are replaced, and a page without records gets an empty batch, so
    finishing twice adds nothing the second time.
    """
    spark = plan.sparkSession
    pages = ["region", "page_num"]
    landed = read_pages(spark, folder).where(B.is_loadable(F.col("content"))).select(*pages).distinct().checkpoint()
    missing = plan.select(*pages).join(landed, pages, "left_anti")
    batches = page_batches(missing, records.join(missing, pages, "left_semi"), "record")
    body = F.to_json("records", {"writeNonAsciiCharacterAsCodePoint": str(ascii_only).lower()})
    write_pages(batches.select(*pages, body.alias("content")), folder)
    return landed


def folder_files(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """The folder's batches under the paths that the loaders know them by; ``path`` has places for region and page."""
    none = F.lit(None)
    return read_pages(spark, folder).select(
        F.format_string(path, "region", "page_num").alias("path"), none.cast("timestamp").alias("modified_at"),
        F.octet_length("content").cast("bigint").alias("length"), "content",
    )


def with_source(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Say of each record whether its page had ``landed`` or was ``added``."""
    known = landed.withColumn("known", F.lit(True))
    source = F.when(F.col("known"), "landed").otherwise("added")
    return records.join(known, ["region", "page_num"], "left").withColumn("source", source).drop("known")


def finish_flats_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Complete a stopped flats load and return every record of its folder.

    ``folder`` holds the load's batches; without one, a new folder starts with the
    latest version of each landed file.
    """
    ensure_checkpoint_dir(spark)
    files = S.flat_batch_files(spark, base_dir)
    if folder is None:
        folder = scratch_path(spark, "flats_load")
        land_batches(files, B.FLAT_PATH, folder)
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    fields = FL.with_merged_fields(FL.flat_details(fetched)).select("url", F.col("fields").alias("record"))
    records = L.extract_flat_links(fetched, regions).join(fields, "url")
    landed = finish_load(folder, L.plan_flats_pages(fetched, regions), records, ascii_only=True)
    back = B.flat_records(folder_files(spark, folder, "cache/%s/batches_load_%d.txt"))
    return with_source(back, landed).select("region", "page_num", "idx", "source", "fields")


def loader_record() -> Column:
    """A complex card and its page's fields, nested and named as the complexes loader writes them."""
    rating = F.struct(F.col("people.score").alias(B.PEOPLE_SCORE_KEY), F.col("people.max").alias(B.PEOPLE_MAX_KEY))
    return F.struct(
        F.col("name").alias(B.NAME_KEY),
        F.col("link").alias(B.LINK_KEY),
        F.col("white").alias(B.WHITE_KEY),
        F.col("black").alias(B.BLACK_KEY),
        rating.alias(B.PEOPLE_KEY),
        F.struct(F.col("builder.name").alias(B.BUILDER_NAME_KEY)).alias(B.BUILDER_KEY),
        F.struct(F.col("address.text").alias(B.ADDRESS_KEY)).alias(B.ADDRESS_KEY),
        F.col("sales_status").alias(B.SALES_KEY),
    )


def finish_complexes_load(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Complete a stopped complexes load and return every record of its folder; ``folder`` is as for flats."""
    ensure_checkpoint_dir(spark)
    files = S.complex_batch_files(spark, base_dir)
    if folder is None:
        folder = scratch_path(spark, "complexes_load")
        land_batches(files, B.COMPLEX_PATH, folder)
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    details = C.complex_details(fetched).select("url", "people", "builder", "address", "sales_status")
    records = L.complex_cards(fetched, regions).join(details, "url", "left").withColumn("record", loader_record())
    landed = finish_load(folder, L.plan_complexes_pages(fetched, regions), records, ascii_only=False)
    back = B.complex_records(folder_files(spark, folder, "json/%s/page_%d.json"))
    return with_source(back, landed).select(
        "region", "page_num", "idx", "source", "name", "link", "white", "black",
        "people_score", "people_max", "builder_name", "address", "sales_status",
    )


# Reference SQL (DuckDB): landed records, and those of planned pages that have not landed.
FINISH_FLATS_LOAD_SQL = f"""
WITH {PB.FLAT_RECORDS_CTE},
landed AS (
    SELECT DISTINCT regexp_extract(path, '^cache/([^/]+)/', 1) AS region, CAST(regexp_extract(path, '_([0-9]+)\\.txt$', 1) AS BIGINT) AS page_num
    FROM valid
),
missing AS (SELECT p.region, p.page_num FROM ({PL.PLAN_FLATS_PAGES_SQL}) p ANTI JOIN landed USING (region, page_num))
SELECT region, page_num, idx, 'landed' AS source, fields FROM ({PB.LOAD_FLAT_BATCHES_SQL})
UNION ALL
SELECT k.region, k.page_num, row_number() OVER (PARTITION BY k.region, k.page_num ORDER BY k.pos) - 1, 'added', m.fields
FROM ({PL.EXTRACT_FLAT_LINKS_SQL}) k JOIN missing USING (region, page_num) JOIN ({PF.MERGE_FLAT_FIELDS_SQL}) m ON m.url = k.url
"""

FINISH_COMPLEXES_LOAD_SQL = f"""
WITH latest_files AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, length DESC) AS turn FROM complex_batch_files) WHERE turn = 1
),
landed AS (
    SELECT DISTINCT regexp_extract(path, '^json/([^/]+)/', 1) AS region, CAST(regexp_extract(path, '_([0-9]+)\\.json$', 1) AS BIGINT) AS page_num
    FROM latest_files WHERE regexp_full_match(path, 'json/[^/]+/page_[0-9]+\\.json') AND json_valid(content) AND json_type(content) = 'ARRAY'
),
missing AS (SELECT p.region, p.page_num FROM ({PL.PLAN_COMPLEXES_PAGES_SQL}) p ANTI JOIN landed USING (region, page_num))
SELECT region, page_num, idx, 'landed' AS source, name, link, white, black, people_score, people_max, builder_name, address, sales_status
FROM ({PB.LOAD_COMPLEX_BATCHES_SQL})
UNION ALL
SELECT c.region, c.page_num, row_number() OVER (PARTITION BY c.region, c.page_num ORDER BY c.pos) - 1, 'added', c.name, c.link, f.white, f.black,
    r.score, r.max, b.name, a.address, s.status
FROM ({PL.EXTRACT_COMPLEX_CARDS_SQL}) c JOIN missing USING (region, page_num)
JOIN ({PL.FLAG_COMPLEX_BADGES_SQL}) f ON f.region = c.region AND f.page_num = c.page_num AND f.pos = c.pos
LEFT JOIN ({PC.AGGREGATE_RATING_SQL}) r ON r.url = c.url LEFT JOIN ({PC.BUILDER_INFO_SQL}) b ON b.url = c.url
LEFT JOIN ({PC.ADDRESS_INFO_SQL}) a ON a.url = c.url LEFT JOIN ({PC.SALES_STATUS_SQL}) s ON s.url = c.url
"""
