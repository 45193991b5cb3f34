"""The current record of every flat and complex page, extracted once.

Parsing HTML is the expensive step of every page job. Reports that take a ``records``
path read the table written here instead of the page bodies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import complexes as C
from estatelens.operators import flats as FL
from estatelens.operators.pages import with_region
from estatelens.session import scratch_path
from estatelens.sinks.tables import save_table
from estatelens.sources import tables as S

FLAT_RECORDS = "flat_records"
COMPLEX_RECORDS = "complex_records"


def write_detail_records(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write current flat and complex page records under ``out_dir`` and
    return them read back."""
    fetched = S.fetched_pages(spark, base_dir)
    flats_path = os.path.join(out_dir, FLAT_RECORDS)
    complexes_path = os.path.join(out_dir, COMPLEX_RECORDS)
    save_table(FL.with_merged_fields(FL.flat_details(fetched)), flats_path)
    save_table(C.complex_details(fetched), complexes_path)
    return {FLAT_RECORDS: spark.read.parquet(flats_path), COMPLEX_RECORDS: spark.read.parquet(complexes_path)}


def complex_url(fields: Column, root_url: Column, link: Column) -> Column:
    """Where a flat's page links to its complex; NULL without the field or the link."""
    return F.when(fields[f"{FL.MAIN_PREFIX}Комплекс"].isNotNull(), F.concat(root_url, link))


def flat_records(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Current flat pages: ``kind, url, region, page_id, fetched_at, fields, complex_url``."""
    flats = with_region(FL.with_merged_fields(FL.flat_details(fetched)), regions)
    link = complex_url(F.col("main"), F.col("root_url"), F.col("complex_link"))
    return flats.select(F.lit("flat").alias("kind"), "url", "region", "page_id", "fetched_at", "fields", link.alias("complex_url"))


def complex_records(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Current complex pages: their known labels as ``fields``, and what reports ask for as columns."""
    labels = F.transform("params", lambda p: F.struct(p["label"].alias("key"), F.array(p["value_text"]).alias("value")))
    none = F.array().cast("array<struct<key:string,value:array<string>>>")
    return with_region(C.complex_details(fetched), regions).select(
        F.lit("complex").alias("kind"), "url", "region", "page_id", "fetched_at",
        FL.last_wins_map(F.coalesce(labels, none)).alias("fields"),
        F.col("h1").alias("name"),
        F.col("builder.name").alias("builder"),
        F.col("builder.rating").alias("builder_rating"),
        F.col("address.text").alias("address"),
        F.col("address.gps").alias("gps"),
        F.col("people.score").alias("score"),
        F.col("people.max").alias("max"),
        F.col("people.voters").alias("voters"),
        "sales_status",
        F.col("deadline.status").alias("deadline"),
    )


def flat_records_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One row per current flat and complex page, written as Parquet at ``path`` (overwriting) and read back."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    path = path or scratch_path(spark, "page_records")
    records = flat_records(fetched, regions).unionByName(complex_records(fetched, regions), allowMissingColumns=True)
    save_table(records, path)
    return spark.read.schema(records.schema).parquet(path)


def current_records(spark: SparkSession, base_dir: str, kind: str, records: str | None) -> DataFrame:
    """Records of one kind, from the table at ``records`` or else from the pages."""
    if records:
        return spark.read.parquet(records).where(F.col("kind") == kind)
    extract = flat_records if kind == "flat" else complex_records
    return extract(S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir))
