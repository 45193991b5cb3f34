"""A content-addressed archive of web captures in WARC form.

Payload bytes are stored once, under their SHA-256; the exact header of every
record is stored apart. Whole records come back through a join of the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CRLF = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32: four groups of 40 bits, each written as eight digits of base 32."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


@dataclass(frozen=True)
class Archive:
    """Folders of the two tables of one archive."""

    payloads: str
    records: str


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", smallest: int = 0) -> Archive:
    """Write one WARC record per row of ``pages (page_id, url, html)`` below ``path``.

    Of rows with equal payloads of at least ``smallest`` bytes, that with the
    smallest id becomes a ``response`` record and the others ``revisit`` records
    that refer to it; rows equal even in id are written as one response and its
    revisits. A null html is an empty payload; null ids come last. ``path`` must
    be new and in shared storage.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha256", F.sha2("payload", 256))
    archive = Archive(f"{path}/payloads", f"{path}/records")

    narrow = rows.select(
        "page_id", "url", "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    # One payload for each digest and task goes to the shuffle.
    rows.groupBy("sha256").agg(F.first("payload").alias("payload")).write.parquet(archive.payloads)

    first = narrow.groupBy("sha256").agg(F.min("page_id").alias("first_id"))
    same_id = F.row_number().over(Window.partitionBy("sha256", "page_id").orderBy("url"))
    is_first = F.col("page_id").eqNullSafe(F.col("first_id")) & (F.col("same_id") == 1)
    revisit = ~is_first & (F.col("payload_bytes") >= smallest)
    typed = (
        narrow.withColumn("same_id", same_id)
        .join(first, "sha256")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("first_id")))
    )
    typed.select(
        "page_id", "sha256", record_header(date).alias("header"), F.lit(HTTP_HEAD + CRLF).cast("binary").alias("http_header")
    ).write.parquet(archive.records)
    return archive


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def record_header(date: str) -> Column:
    """The record's WARC header, to its blank line; a revisit's block has only the HTTP header."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    revisit = F.col("record_type") == "revisit"
    length = F.lit(len(HTTP_HEAD + CRLF)) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    url = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]+", " ")
    more = F.concat(line("WARC-Refers-To", record_id(F.col("refers_to"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", record_id(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, more).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit(CRLF),
    ).cast("binary")


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record with its payload: ``page_id, header, http_header, payload``.

    Payloads are checked against the digest they are stored under; damaged ones
    end the job.
    """
    payloads = spark.read.parquet(archive.payloads)
    sound = F.sha2("payload", 256) == F.col("sha256")
    checked = payloads.select(
        "sha256", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256"))).alias("payload")
    )
    return spark.read.parquet(archive.records).join(checked, "sha256", "left").drop("sha256")


def warc_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file, one binary value ``warc`` each."""
    head = F.col("header").cast("string")
    body = F.when(head.contains("WARC-Type: revisit" + CRLF), F.lit(b"")).otherwise(F.col("payload"))
    return records.select("page_id", F.concat("header", "http_header", body, F.lit((CRLF * 2).encode())).alias("warc"))


def header_field(name: str) -> Column:
    """One field of a record's header, null if it is not there."""
    value = F.regexp_extract(F.col("header").cast("string"), rf"(?m)^{name}: ([^\r]*)", 1)
    return F.when(value != "", value)
