"""Shared streaming plumbing: file sources and run-until-caught-up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


#: Bytes of new files that one micro-batch takes, so that a backlog is worked off in steps.
BATCH_BYTES = 16 << 30


def stream_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet file stream with an explicit schema, ``BATCH_BYTES`` at a time.

    ``path`` is a folder that receives new files, or a single file (read
    through a one-file glob, since the file source lists folders).
    """
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
