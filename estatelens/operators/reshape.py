"""Reshaping records into wide tables with safe Latin column names.

Record keys come from the pages, so the set of columns depends on the data.
Keys (or dotted paths of nested records) are found with a distributed
distinct, only the key names reach the driver, and the wide table is one
``select`` of map or variant lookups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import safe_name_py

def unique_names(keys: list[str]) -> dict[str, str]:
    """Safe Latin names for ``keys``; names equal ignoring case get ``_2``,
    ``_3`` ... in sorted order of the original keys, passing over names that
    another key has by itself."""
    names = {key: safe_name_py(key) for key in sorted(set(keys))}
    taken = {name.lower() for name in names.values()}
    next_number: dict[str, int] = {}
    for key, name in names.items():
        base = name.lower()
        n = next_number.get(base, 1)
        while n > 1 and f"{base}_{n}" in taken:
            n += 1
        next_number[base] = n + 1
        if n > 1:
            names[key] = f"{name}_{n}"
            taken.add(f"{base}_{n}")
    return names


def unique_name_table(keys: DataFrame) -> DataFrame:
    """:func:`unique_names` of the keys of each source, for ``(source, key)`` rows.

    A group holds the labels of one source, never data rows.
    """

    def name(group: pd.DataFrame) -> pd.DataFrame:
        return group.assign(column_name=group["key"].map(unique_names(list(group["key"]))))

    return keys.select("source", "key").groupBy("source").applyInPandas(name, "source string, key string, column_name string")


def map_keys(df: DataFrame, map_col: str) -> DataFrame:
    """Distinct keys of a map column, as rows ``key``."""
    return df.select(F.explode(F.map_keys(map_col)).alias("key")).distinct()


def collect_keys(keys: DataFrame) -> list[str]:
    """Key names to the driver: schema metadata, bounded by the labels a site
    prints, never data rows."""
    return sorted(r["key"] for r in keys.collect())


def variant_leaf_paths(records: DataFrame, rec_col: str) -> DataFrame:
    """Distinct leaf paths of nested variant records with their merged type.

    Returns rows ``path`` (list of keys), ``key`` (dotted path) and
    ``vtype`` (the leaf's type as ``schema_of_variant`` prints it). Objects are
    expanded level by level; lists and scalars are leaves.
    """
    level = records.select(
        F.array().cast("array<string>").alias("path"), F.col(rec_col).alias("v")
    )
    leaves = None
    while leaves is None or not level.isEmpty():
        as_map = F.try_variant_get("v", "$", "map<string,variant>")
        expanded = level.where(as_map.isNotNull()).select(
            "path", F.explode(as_map).alias("k", "child")
        ).select(F.concat("path", F.array("k")).alias("path"), F.col("child").alias("v"))
        is_obj = F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
        found = expanded.where(~is_obj)
        leaves = found if leaves is None else leaves.unionByName(found)
        level = expanded.where(is_obj)
    return (
        leaves.groupBy("path")
        .agg(F.schema_of_variant_agg("v").alias("vtype"))
        .select("path", F.array_join("path", ".").alias("key"), "vtype")
    )


def spark_type_of(vtype: str) -> str:
    """Spark type used for a variant leaf type."""
    t = vtype.upper()
    if t.startswith("ARRAY"):
        return "array<string>"
    if t in ("BIGINT", "INT", "SMALLINT", "TINYINT"):
        return "bigint"
    if t.startswith("DECIMAL") or t in ("DOUBLE", "FLOAT"):
        return "double"
    if t == "BOOLEAN":
        return "boolean"
    return "string"


def variant_path_expr(rec: Column, path: list[str], type_: str) -> Column:
    json_path = "$" + "".join(f'["{k}"]' if "'" in k else f"['{k}']" for k in path)
    return F.try_variant_get(rec, json_path, type_)
