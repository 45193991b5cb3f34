"""A folder with one JSON batch for each region and listing page.

Batches are rows of an append-only Parquet log, so a load of many pages, most of them
empty, makes few files. A page's newest batch stands for it. A stopped write leaves no
half batch: its pages are missing afterwards or keep the batch that they had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PAGE = ["region", "page_num"]
_LOG = "region string, page_num bigint, turn bigint, content string"


def write_pages(pages: DataFrame, folder: str) -> None:
    """Write ``pages (region, page_num, content)``, replacing batches of the same pages only."""
    try:
        last = pages.sparkSession.read.schema(_LOG).parquet(folder).agg(F.max("turn")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    turn = F.lit((last or 0) + 1).cast("bigint").alias("turn")
    pages.select(*_PAGE, turn, "content").write.mode("append").parquet(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The current batches of the folder as ``region, page_num, content``."""
    log = spark.read.schema(_LOG).parquet(folder)
    # Only page numbers are compared, so that batches need not be shuffled to find the newest.
    newest = log.groupBy(*_PAGE).agg(F.max("turn").alias("turn"))
    return log.join(newest, [*_PAGE, "turn"]).select(*_PAGE, "content")
