"""Readers for the input tables.

Every job reads its inputs through these functions, so a deployment can point
them at a catalog or a different storage layout in one place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.session import ship_package

FETCHED_PAGES = "fetched_pages"
SITE_REGIONS = "site_regions"
FLAT_BATCH_FILES = "flat_batch_files"
COMPLEX_BATCH_FILES = "complex_batch_files"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


def fetched_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FETCHED_PAGES)


def site_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SITE_REGIONS)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects of batch files repeat a key; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def flat_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, base_dir, FLAT_BATCH_FILES)


def complex_batch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    allow_repeated_keys(spark)
    return read_table(spark, base_dir, COMPLEX_BATCH_FILES)


def complex_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "complex_snapshots")
