"""Streaming refresh of record tables from landed batch files.

Batch files are read as a stream with an explicit schema. Each micro-batch
quarantines file versions that do not parse, and appends the records of the
versions that do, tagged with their version ``(modified_at, length)``. A file
holding ``[]`` appends one marker row, so it counts as done. Readers keep, per
path, only the newest parsed version. The checkpoint makes a restart resume
with the next unseen files; re-running a batch appends identical rows, which
the read collapses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators import batches as B
from estatelens.streaming.common import run_until_caught_up, stream_source

BATCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)


def _records_with_markers(files: DataFrame, kind: str) -> DataFrame:
    """Loadable records of file versions as ``path, version, region,
    page_num, idx, record`` (record as JSON text, NULL for the marker row of
    an empty file)."""
    pattern = B.FLAT_PATH if kind == "flat" else B.COMPLEX_PATH
    region, page = B.path_parts(F.col("path"), pattern)
    parsed = files.select(
        "path",
        F.struct("modified_at", "length").alias("version"),
        region.alias("region"),
        page.alias("page_num"),
        B.records_variant(F.col("content")).alias("records"),
        F.from_json("content", "array<string>").alias("texts"),
    ).where(F.col("records").isNotNull() & F.col("region").isNotNull())
    return parsed.select(
        "path",
        "version",
        "region",
        "page_num",
        F.posexplode_outer("texts").alias("idx", "record"),
    )


def run_batch_refresh(
    spark: SparkSession, source: str, kind: str, table: str, quarantine_table: str, checkpoint: str
) -> None:
    """Process all available batch-file versions of ``kind`` ('flat' or
    'complex') into the records table."""
    stream = stream_source(spark, source, BATCH_FILE_SCHEMA)
    pattern = B.FLAT_PATH if kind == "flat" else B.COMPLEX_PATH

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        B.quarantine(batch, kind, pattern).withColumn("_batch", F.lit(epoch)).write.mode("append").parquet(
            quarantine_table
        )
        _records_with_markers(batch, kind).withColumn("_batch", F.lit(epoch)).write.mode("append").parquet(table)
        batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)


def newest_versions(spark: SparkSession, table: str) -> DataFrame:
    """Rows of each path's newest loaded version, markers of empty files included."""
    log = spark.read.parquet(table).drop("_batch").dropDuplicates(["path", "version", "idx"])
    newest = log.groupBy("path").agg(F.max("version").alias("version"))
    return log.join(newest, ["path", "version"], "left_semi")


def current_records(spark: SparkSession, table: str) -> DataFrame:
    """Records of each path's newest loaded version, repeats kept, markers dropped."""
    return newest_versions(spark, table).where(F.col("record").isNotNull())


def compact_records(spark: SparkSession, table: str, into: str) -> None:
    """Write what counts of the log at ``table`` as a new log at ``into``, with which the refresh can go on."""
    newest_versions(spark, table).withColumn("_batch", F.lit(-1)).write.mode("append").parquet(into)


def current_flat_records(spark: SparkSession, table: str) -> DataFrame:
    """Flat records as ``region, page_num, fields`` (values as lists)."""
    recs = current_records(spark, table)
    as_map = F.try_variant_get(F.try_parse_json("record"), "$", "map<string,variant>")
    return recs.select(
        "region",
        "page_num",
        F.transform_values(as_map, lambda k, v: B.as_string_list(v)).alias("fields"),
    )


def current_complex_records(spark: SparkSession, table: str) -> DataFrame:
    """Complex records as ``region, page_num, idx, rec_variant``."""
    recs = current_records(spark, table)
    return recs.select("region", "page_num", "idx", F.try_parse_json("record").alias("rec_variant"))
