"""Multi-stage column plans built once per Spark session.

Extraction jobs are a few ``select`` stages of large higher-order
expressions. Building those Column objects costs thousands of calls into the
JVM, so each job builds its stages once per SparkContext and reuses them;
unresolved columns do not depend on any DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

Stages = list[list[Column | str]]
_BUILT: dict[tuple[str, int], Stages] = {}


def cached_stages(build: Callable[[], Stages]) -> Callable[[], Stages]:
    """Memoise a stage builder per active SparkContext."""

    def get() -> Stages:
        key = (f"{build.__module__}.{build.__qualname__}", id(SparkContext._active_spark_context))
        if key not in _BUILT:
            _BUILT[key] = build()
        return _BUILT[key]

    return get


def apply_stages(df: DataFrame, stages: Stages) -> DataFrame:
    for cols in stages:
        df = df.select(*cols)
    return df
