"""Persist extracted records as one JSON batch per listing page.

Each planned listing page becomes one JSON line ``{"page_num": n,
"records": [...]}`` under a ``region=`` partition, written in append mode, so
a stopped load can resume from the pages already written. A page that yields
no record is still written, with an empty ``records`` list, which marks it
done.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


#: Stated, so that a region such as 077 is not taken for a number.
_LINES = "value string, region string"


def page_batches(plan: DataFrame, records: DataFrame, record_col: str) -> DataFrame:
    """One row per planned (region, page_num) with the list of its records
    (empty for pages without records). ``records`` carries region, page_num,
    pos and ``record_col``; the list keeps page order."""
    grouped = records.groupBy("region", "page_num").agg(
        F.array_sort(
            F.collect_list(F.struct("pos", F.col(record_col).alias("r"))),
            lambda a, b: F.when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0),
        ).alias("items")
    )
    empty = F.array().cast(ArrayType(records.schema[record_col].dataType))
    return plan.select("region", "page_num").join(grouped, ["region", "page_num"], "left").select(
        "region",
        "page_num",
        F.coalesce(F.transform("items", lambda i: i["r"]), empty).alias("records"),
    )


def without_written(batches: DataFrame, path: str) -> DataFrame:
    """The page batches that the folder does not hold yet; all of them where there is no folder."""
    try:
        written = batches.sparkSession.read.schema(_LINES).text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return batches
    done = written.select("region", F.from_json("value", "page_num bigint")["page_num"].alias("page_num"))
    return batches.join(done, ["region", "page_num"], "left_anti")


def write_batches(batches: DataFrame, path: str, ascii_only: bool) -> None:
    """Append page batches as JSON lines partitioned by region.

    Pages that an earlier load wrote into the folder stay as they are, so a
    stopped load goes on where it ended.
    """
    body = F.to_json(F.struct("page_num", "records"), {"writeNonAsciiCharacterAsCodePoint": str(ascii_only).lower()})
    left = without_written(batches, path)
    left.select("region", body.alias("value")).write.mode("append").partitionBy("region").text(path)


def read_batches(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Read page batches back: region, page_num, records."""
    raw = spark.read.schema(_LINES).text(path)
    parsed = F.from_json("value", f"struct<page_num:bigint,records:array<{record_type}>>")
    return raw.select("region", parsed.alias("b")).select("region", "b.page_num", "b.records")
