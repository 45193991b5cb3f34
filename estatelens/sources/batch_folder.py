"""Batch files on disk as a batch-file table.

Loads that wrote their JSON batches to a folder (``cache/<region>/...`` or
``json/<region>/...``) can be read straight from it: the ``binaryFile``
source lists every file, including ones holding only ``[]``, with its size
and modification time, so the validation, loading and resume jobs apply
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_batch_folder(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Files under ``root`` as ``path`` (relative to ``root``),
    ``modified_at``, ``length`` and ``content`` (UTF-8 text)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^file:", "")
    return files.select(
        F.when(rel.startswith(prefix), F.substring(rel, len(prefix) + 1, 1 << 30)).otherwise(rel).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )
