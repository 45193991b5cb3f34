"""Table sinks: overwrite, keyed upsert and dated CSV/TSV snapshots.

The keyed upsert keeps a table as an append-only Parquet log of versioned
rows and resolves each key to its newest version when read. Appends are
idempotent (re-applying the same rows changes nothing on read), need no
in-place rewrite, and survive a failed job: a half-written append is
discarded by Spark's output committer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def save_catalog_table(df: DataFrame, database: str, name: str, location: str | None = None) -> str:
    """Replace the Parquet catalog table ``database.name`` whole; returns its full name.

    A missing database is created, at ``location`` if given, else in the warehouse.
    """
    spark, quoted = df.sparkSession, _quoted(database, name)
    if not spark.catalog.databaseExists(quoted[0]):
        place = "LOCATION '{}'".format(location.replace("\\", "\\\\").replace("'", "\\'")) if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted[0]} {place}")
    df.write.format("parquet").mode("overwrite").saveAsTable(".".join(quoted))
    return f"{database}.{name}"


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(".".join(_quoted(database, name)))


def _quoted(*names: str) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in names]


def keyed_table_upsert(
    changes: DataFrame, path: str, key: str | list[str], version: str, batch_id: str | int
) -> None:
    """Append versioned rows for keys; the newest ``version`` of a key wins
    on read. ``batch_id`` names the batch for auditing."""
    changes.withColumn("_batch", F.lit(str(batch_id))).write.mode("append").parquet(path)


def keyed_table_read(spark: SparkSession, path: str, key: str | list[str], version: str) -> DataFrame:
    """Current rows of a keyed table: per key, the row with the greatest
    ``version`` (a map-side partial aggregate, so hot keys stay cheap)."""
    keys = [key] if isinstance(key, str) else list(key)
    log = spark.read.parquet(path).drop("_batch")
    cols = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )


def compact_keyed_table(spark: SparkSession, path: str, into: str, key: str | list[str], version: str) -> None:
    """Write the current rows of the log at ``path`` as a new log at ``into``, one row per key.

    The old log stays. A stream goes on with the new one when it is started with it and
    its old checkpoint; late rows of older versions still lose.
    """
    keyed_table_upsert(keyed_table_read(spark, path, key, version), into, key, version, "compacted")


def _text_columns(df: DataFrame) -> DataFrame:
    """Arrays joined with ', ' and every other column as its text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), ", ").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "encoding": "UTF-8",
}


#: The text of a NULL in a snapshot. A value that reads so gets one more backslash.
_MARKER = r"^(\\+N)\z"
_ESCAPED_MARKER = r"^\\(\\+N)\z"


def export_snapshot(
    df: DataFrame, path: str, snapshot_date: str, sep: str = ","
) -> None:
    """Write ``df`` as delimited text partitioned by region and snapshot date.

    Only the (region, snapshot_date) partitions present in ``df`` are
    replaced. NULL is written as ``\\N`` so it stays distinct from ``''``;
    values with the separator, quotes or newlines are quoted.
    """
    text = _text_columns(df)
    values = {c: F.regexp_replace(c, _MARKER, r"\\$1") for c in text.columns if c != "region"}
    out = text.withColumns(values).withColumn("snapshot_date", F.lit(snapshot_date))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_OPTIONS)
        .option("sep", sep)
        .partitionBy("region", "snapshot_date")
        .csv(path)
    )


def read_snapshot(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Read a snapshot back with every column as text."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns if c not in ("region", "snapshot_date")]
        + [T.StructField("region", T.StringType()), T.StructField("snapshot_date", T.StringType())]
    )
    raw = spark.read.options(**_CSV_OPTIONS).option("sep", sep).option("multiLine", "true").schema(schema).csv(path)
    return raw.withColumns({c: F.regexp_replace(c, _ESCAPED_MARKER, "$1") for c in raw.columns if c not in ("region", "snapshot_date")})


def check_snapshot(df: DataFrame, back: DataFrame) -> None:
    """Raise ``ValueError`` unless ``back`` holds the rows of ``df``, as text and as often.

    Regions that ``df`` does not have are left out: their snapshots are older.
    """
    text = _text_columns(df)
    same = back.join(text.select("region").distinct(), "region", "left_semi").select(*text.columns, F.lit(-1).alias("_n"))
    sides = text.withColumn("_n", F.lit(1)).unionByName(same)
    if not sides.groupBy(*text.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty():
        raise ValueError("the snapshot read back differs from the table written")
