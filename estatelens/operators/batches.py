"""Landed JSON batch files: validation, latest versions and record loading.

A batch file holds one JSON array of records for one region and listing page.
Files are parsed with Spark's VARIANT type, so a value that is a string stays
distinguishable from a list, and torn or non-array content is detected
without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAT_PATH = r"^cache/([^/]+)/batches_load_([0-9]+)\.txt$"
COMPLEX_PATH = r"^json/([^/]+)/page_([0-9]+)\.json$"

# Keys of complex records, as the complexes loader writes them.
NAME_KEY = "Наименование комплекса"
LINK_KEY = "Ссылка"
WHITE_KEY = "В белом списке"
BLACK_KEY = "В чёрном списке"
PEOPLE_KEY = "Народный рейтинг"
PEOPLE_SCORE_KEY = "Агрегированый рейтинг"
PEOPLE_MAX_KEY = "Максимально возможный агрегированный рейтинг"
BUILDER_KEY = "Застройщик"
BUILDER_NAME_KEY = "Название"
ADDRESS_KEY = "Адрес"
SALES_KEY = "Статус продаж"


def path_parts(path: Column, pattern: str) -> tuple[Column, Column]:
    """(region, page_num) from a batch path; NULL when the path does not match."""
    ok = path.rlike(pattern)
    region = F.when(ok, F.regexp_extract(path, pattern, 1))
    page = F.when(ok, F.regexp_extract(path, pattern, 2).try_cast("bigint"))
    return region, page


def records_variant(content: Column) -> Column:
    """The file's records as ``array<variant>``; NULL unless the content is a
    JSON array whose every element is an object."""
    arr = F.try_variant_get(F.try_parse_json(content), "$", "array<variant>")
    return F.when(
        F.forall(arr, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull()),
        arr,
    )


def is_loadable(content: Column) -> Column:
    return records_variant(content).isNotNull()


def latest_versions(files: DataFrame) -> DataFrame:
    """Each path's latest version: greatest ``modified_at``, ties to the larger
    ``length``. A map-side partial aggregate, so a path with many versions
    does not concentrate in one task."""
    return (
        files.groupBy("path")
        .agg(
            F.max_by(
                F.struct("modified_at", "length", "content"), F.struct("modified_at", "length")
            ).alias("v")
        )
        .select("path", "v.modified_at", "v.length", "v.content")
    )


def quarantine(files: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Rows that cannot be loaded, with the first applicable reason:
    ``unparsable``, ``bad_path`` or ``length_mismatch``."""
    reason = (
        F.when(~is_loadable(F.col("content")), "unparsable")
        .when(~F.col("path").rlike(pattern), "bad_path")
        .when(F.col("length") != F.octet_length("content"), "length_mismatch")
    )
    return (
        files.select(F.lit(kind).alias("kind"), "path", "modified_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["kind", "path", "modified_at", "reason"])
    )


def as_string_list(v: Column) -> Column:
    """A record value as a list: a string becomes a one-item list."""
    return F.when(
        F.schema_of_variant(v) == "STRING", F.array(F.variant_get(v, "$", "string"))
    ).otherwise(F.try_variant_get(v, "$", "array<string>"))


def flat_records(files: DataFrame) -> DataFrame:
    """One row per flat record of the given file versions.

    Columns: region, page_num, idx, fields (map<string, array<string>>),
    path, modified_at, length. Unloadable content and bad paths give no rows.
    """
    region, page = path_parts(F.col("path"), FLAT_PATH)
    staged = files.select(
        region.alias("region"),
        page.alias("page_num"),
        "path",
        "modified_at",
        "length",
        records_variant(F.col("content")).alias("records"),
    ).where(F.col("region").isNotNull() & F.col("records").isNotNull())
    return staged.select(
        "region", "page_num", "path", "modified_at", "length", F.posexplode("records").alias("idx", "rec")
    ).select(
        "region",
        "page_num",
        F.col("idx").cast("int").alias("idx"),
        F.transform_values(
            F.try_variant_get("rec", "$", "map<string,variant>"), lambda k, v: as_string_list(v)
        ).alias("fields"),
        "path",
        "modified_at",
        "length",
    )


def load_flat_batches(files: DataFrame) -> DataFrame:
    """Flat records of each path's latest version."""
    return flat_records(latest_versions(files)).select("region", "page_num", "idx", "fields")


def _get(rec: Column, *keys: str, type_: str = "string") -> Column:
    path = "$" + "".join(f"['{k}']" for k in keys)
    return F.try_variant_get(rec, path, type_)


def complex_records(files: DataFrame) -> DataFrame:
    """One row per complex record of the given file versions, with the card
    fields and the most used nested fields typed, the record as a variant
    and its original JSON text."""
    region, page = path_parts(F.col("path"), COMPLEX_PATH)
    staged = files.select(
        region.alias("region"),
        page.alias("page_num"),
        "path",
        "modified_at",
        "length",
        records_variant(F.col("content")).alias("records"),
        F.from_json("content", "array<string>").alias("texts"),
    ).where(F.col("region").isNotNull() & F.col("records").isNotNull())
    exploded = staged.select(
        "region",
        "page_num",
        "path",
        "modified_at",
        "length",
        "texts",
        F.posexplode("records").alias("idx", "rec"),
    )
    rec = F.col("rec")
    return exploded.select(
        "region",
        "page_num",
        F.col("idx").cast("int").alias("idx"),
        _get(rec, NAME_KEY).alias("name"),
        _get(rec, LINK_KEY).alias("link"),
        _get(rec, WHITE_KEY).alias("white"),
        _get(rec, BLACK_KEY).alias("black"),
        _get(rec, PEOPLE_KEY, PEOPLE_SCORE_KEY, type_="double").alias("people_score"),
        _get(rec, PEOPLE_KEY, PEOPLE_MAX_KEY, type_="bigint").alias("people_max"),
        _get(rec, BUILDER_KEY, BUILDER_NAME_KEY).alias("builder_name"),
        _get(rec, ADDRESS_KEY, ADDRESS_KEY).alias("address"),
        _get(rec, SALES_KEY).alias("sales_status"),
        F.try_element_at("texts", F.col("idx") + 1).alias("record"),
        F.col("rec").alias("rec_variant"),
        "path",
        "modified_at",
        "length",
    )


def load_complex_batches(files: DataFrame) -> DataFrame:
    return complex_records(latest_versions(files)).select(
        "region",
        "page_num",
        "idx",
        "name",
        "link",
        "white",
        "black",
        "people_score",
        "people_max",
        "builder_name",
        "address",
        "sales_status",
        "record",
    )


def done_pages(files: DataFrame, pattern: str) -> DataFrame:
    """(region, page_num) of every batch path, whatever its content."""
    region, page = path_parts(F.col("path"), pattern)
    return (
        files.select(region.alias("region"), page.alias("page_num"))
        .where(F.col("region").isNotNull())
        .distinct()
    )
