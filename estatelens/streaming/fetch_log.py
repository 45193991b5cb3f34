"""Streaming jobs over the fetch log.

The fetch log arrives in stored order, with rows up to four days late and
exact copies. Each job reads it as a file stream with an explicit schema,
checkpoints its progress so a restart resumes where it stopped, and keeps a
keyed result table current through ``foreachBatch``: every micro-batch
appends versioned rows, and readers take the newest version per key (see
``estatelens.sinks.tables``). Re-running a micro-batch after a failure writes
the same rows again, which leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.functions.text import money
from estatelens.operators import cleaning as CL
from estatelens.operators import flats as FL
from estatelens.operators.elements import select_elements
from estatelens.operators.pages import with_region
from estatelens.sinks.tables import keyed_table_read, keyed_table_upsert
from estatelens.streaming.common import run_until_caught_up, stream_source

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)
HOUR_MICROS = 3_600_000_000


def hour_start(ts):
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_micros(
        (F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS)).cast("bigint")
    )


def run_fetch_status_by_hour(
    spark: SparkSession, source: str, regions: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Process all available fetch-log files and return fetches per region, UTC hour and status.

    The table holds one narrow row per fetch, keyed by ``page_id``, so copies
    count once and rows count however late they arrive. No state is kept in
    the stream.
    """

    def upsert(batch: DataFrame, epoch: int) -> None:
        tagged = with_region(batch.select("page_id", "url", "fetched_at", "http_status"), regions)
        rows = tagged.select(
            "page_id",
            "region",
            hour_start(F.col("fetched_at")).alias("hour_start"),
            "http_status",
            F.lit(epoch).cast("bigint").alias("version"),
        )
        keyed_table_upsert(rows, table, ["page_id"], "version", epoch)

    q = (
        stream_source(spark, source, FETCH_SCHEMA)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return read_fetch_status(spark, table)


def read_fetch_status(spark: SparkSession, table: str) -> DataFrame:
    fetches = keyed_table_read(spark, table, ["page_id"], "version")
    return fetches.groupBy("region", "hour_start", "http_status").agg(F.count("*").alias("fetches"))


PRICE_SELECTORS = FL.PRICE_SELECTORS


def fetch_prices(batch: DataFrame) -> DataFrame:
    """Price and price per m² of the successful flat fetches of a batch."""
    ok = batch.where(
        F.col("url").contains(FL.FLAT_MARKER) & (F.col("http_status") == 200) & F.col("html").isNotNull()
    ).select("url", "page_id", "fetched_at", "html")
    el = select_elements(ok, PRICE_SELECTORS)
    nodes = F.col("nodes")
    staged = el.select("url", "page_id", "fetched_at", "nodes", N.first_of(nodes, "info").alias("info"))
    items = FL.main_map(FL.main_pairs(nodes, F.col("info")))["main_Цена"]
    split = CL.split_price(items)
    return staged.select(
        "url",
        "page_id",
        "fetched_at",
        F.when(items.isNotNull(), money(split["total"])).alias("price"),
        F.when(items.isNotNull(), money(split["per_m2"])).alias("per_m2"),
    )


def run_latest_flat_prices(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Keep each flat's price from its newest fetch; a late, older fetch never
    replaces a newer one."""
    stream = stream_source(spark, source, FETCH_SCHEMA)

    def upsert(batch: DataFrame, epoch: int) -> None:
        prices = fetch_prices(batch).withColumn("version", F.struct("fetched_at", "page_id"))
        keyed_table_upsert(prices, table, "url", "version", epoch)

    q = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return keyed_table_read(spark, table, "url", "version").select(
        "url", "page_id", "fetched_at", "price", "per_m2"
    )


COUNT_SELECTOR = {"count": Selector(tag="span", cls="count")}


def poll_totals(batch: DataFrame, regions: DataFrame) -> DataFrame:
    """Site totals read from the count-page polls of a batch."""
    polls = with_region(
        batch.where((F.col("http_status") == 200) & F.col("html").isNotNull() & F.col("url").endswith("/new-flats/")),
        regions,
    ).where(F.col("url") == F.concat("root_url", F.lit("/new-flats/")))
    el = select_elements(polls.select("region", "page_id", "fetched_at", "html"), COUNT_SELECTOR)
    second = F.try_element_at(N.select(F.col("nodes"), "count"), F.lit(2))
    total = F.regexp_replace(N.text(second), "[ \u00a0]", "").try_cast("bigint")
    return el.select("region", "page_id", "fetched_at", total.alias("total"))


def run_site_total_monitor(
    spark: SparkSession, source: str, regions: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Record every count-page poll as it arrives; the monitor summarises the
    polls per region (copies counted once)."""
    stream = stream_source(spark, source, FETCH_SCHEMA)

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = poll_totals(batch, regions).withColumn("version", F.lit(0))
        keyed_table_upsert(rows, table, "page_id", "version", epoch)

    q = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(q)
    return site_total_summary(keyed_table_read(spark, table, "page_id", "version"))


def site_total_summary(polls: DataFrame) -> DataFrame:
    """Per region: polls, valid polls, min / max total and the newest valid total."""
    valid = F.col("total").isNotNull()
    newest = F.max_by(F.struct("fetched_at", "total"), F.when(valid, F.struct("fetched_at", "page_id")))
    return polls.groupBy("region").agg(
        F.count("*").alias("polls"),
        F.count("total").alias("valid"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        newest.alias("n"),
    ).select(
        "region",
        "polls",
        "valid",
        "min_total",
        "max_total",
        F.col("n.fetched_at").alias("latest_at"),
        F.col("n.total").alias("latest_total"),
    )
