"""Jobs over landed JSON batch files: loading, validation, cleaning, naming,
upserts and resume plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.text import CYRILLIC, LATIN, ustrip
from estatelens.operators import batches as B
from estatelens.operators import cleaning as CL
from estatelens.operators import listings as L
from estatelens.plans import listings as PL
from estatelens.operators.reshape import (
    collect_keys,
    map_keys,
    spark_type_of,
    unique_name_table,
    unique_names,
    variant_leaf_paths,
    variant_path_expr,
)
from estatelens.sinks.tables import keyed_table_read, keyed_table_upsert
from estatelens.session import scratch_path
from estatelens.sources import tables as S


def load_flat_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All flat records of the latest version of every flat batch file."""
    return B.load_flat_batches(S.flat_batch_files(spark, base_dir))


def load_complex_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All complex records of the latest version of every complex batch file."""
    return B.load_complex_batches(S.complex_batch_files(spark, base_dir))


def quarantine_bad_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch file versions that cannot be loaded, with the reason."""
    flats = B.quarantine(S.flat_batch_files(spark, base_dir), "flat", B.FLAT_PATH)
    cplx = B.quarantine(S.complex_batch_files(spark, base_dir), "complex", B.COMPLEX_PATH)
    return flats.unionByName(cplx)


def _flat_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_flat_batches(spark, base_dir)


def clean_list_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description and address lists of each flat record as plain text."""
    f = F.col("fields")
    return _flat_rows(spark, base_dir).select(
        "region",
        "page_num",
        "idx",
        CL.clean_list_text(f[CL.DESCRIPTION]).alias("description"),
        CL.clean_list_text(f[CL.ADDRESS]).alias("address"),
    )


def split_metro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro field of each flat record split into station, time and extra."""
    m = CL.split_metro(F.col("fields")[CL.METRO])
    return _flat_rows(spark, base_dir).select(
        "region", "page_num", "idx", m["station"].alias("station"), m["time"].alias("time"), m["extra"].alias("extra")
    )


def split_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price text of each flat record split into total and per m²."""
    p = CL.split_price(F.col("fields")[CL.PRICE])
    return _flat_rows(spark, base_dir).select(
        "region", "page_num", "idx", p["total"].alias("total"), p["per_m2"].alias("per_m2")
    )


def split_deadline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion deadline of each flat record split into current, postponed, changes."""
    d = CL.split_deadline(F.col("fields")[CL.DEADLINE])
    return _flat_rows(spark, base_dir).select(
        "region",
        "page_num",
        "idx",
        d["current"].alias("current"),
        d["postponed"].alias("postponed"),
        d["changes"].alias("changes"),
    )


def cleaned_flat_frame(rows: DataFrame) -> DataFrame:
    """The cleaned wide flat table of loaded records (region, page_num, idx)."""
    keys = sorted({*collect_keys(map_keys(rows, "fields")), CL.ADDRESS, CL.DESCRIPTION})
    cols = CL.cleaned_columns(F.col("fields"), keys)
    names = unique_names(list(cols) + ["region", "page_num", "idx"])
    return rows.select("region", "page_num", "idx", *[c.alias(names[k]) for k, c in cols.items()])


def clean_flat_batches(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Cleaned flat table from landed batch files, written as Parquet
    (overwriting) and read back."""
    rows = _flat_rows(spark, base_dir).checkpoint()
    out_path = out_path or scratch_path(spark, "clean_flat_batches")
    cleaned_flat_frame(rows).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def complex_leaf_paths(records: DataFrame) -> DataFrame:
    """Distinct dotted paths of flattened complex records (``rec_variant``)."""
    return variant_leaf_paths(records.select("rec_variant"), "rec_variant")


def sanitize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safe, unique Latin column names for every flat record key and every
    dotted path of complex records."""
    flat_keys = map_keys(_flat_rows(spark, base_dir), "fields").select(F.lit("flat").alias("source"), "key")
    complexes = B.complex_records(B.latest_versions(S.complex_batch_files(spark, base_dir)))
    cplx_keys = complex_leaf_paths(complexes).select(F.lit("complex").alias("source"), "key").distinct()
    return unique_name_table(flat_keys.unionByName(cplx_keys))


def flatten_complex_frame(records: DataFrame, fixed: list[str], texts: tuple[str, ...] = ()) -> DataFrame:
    """Flatten complex records (``rec_variant``) into one column per dotted
    path with safe names; ``fixed`` columns are kept in front.

    The keys in ``texts`` are text columns, also where no record has them. A key
    that holds a dot and a nested path that reads alike get a column each."""
    leaves = {tuple(r["path"]): r["vtype"] for r in complex_leaf_paths(records).collect()}
    leaves |= {(key,): "STRING" for key in texts}
    keys: dict[str, tuple[str, ...]] = {}
    for path in sorted(leaves, key=lambda p: (".".join(p), -len(p))):
        key, n = ".".join(path), 2
        while key in keys:
            key, n = f"{'.'.join(path)} {n}", n + 1
        keys[key] = path
    names = unique_names([*keys, *fixed])
    values = {key: variant_path_expr(F.col("rec_variant"), list(path), spark_type_of(leaves[path])) for key, path in keys.items()}
    return records.select(*fixed, *[value.alias(names[key]) for key, value in values.items()])


def upsert_complexes_frame(files: DataFrame) -> DataFrame:
    """Changes to apply: one row per link from the last record of these files
    (by modified_at, length, position)."""
    recs = B.complex_records(files).withColumn("link_key", ustrip(F.col("link"))).where(
        F.col("link_key").isNotNull() & (F.col("link_key") != "")
    )
    order = F.struct("modified_at", "length", "idx")
    last = recs.groupBy("link_key").agg(
        F.max_by(
            F.struct("name", "white", "black", "builder_name", "region", "page_num", "modified_at", "length", "idx"),
            order,
        ).alias("r")
    )
    return last.select(
        F.col("link_key").alias("link"),
        F.col("r.name").alias("name"),
        (F.col("r.white") == "W").alias("white"),
        (F.col("r.black") == "B").alias("black"),
        F.col("r.builder_name").alias("builder"),
        F.col("r.region").alias("region"),
        F.col("r.page_num").alias("page_num"),
        F.col("r.modified_at").alias("modified_at"),
        F.struct(F.col("r.modified_at"), F.col("r.length"), F.col("r.idx")).alias("version"),
    )


def upsert_complexes_by_link(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge complex batch files into a table keyed by link; later files win.

    Files that do not parse are skipped and listed, with the reason, in a table
    beside it, ``<table_path>-quarantine``. Applying the same files again leaves
    both tables unchanged.
    """
    table_path = table_path or scratch_path(spark, "complexes_by_link")
    files = S.complex_batch_files(spark, base_dir)
    rejected = B.quarantine(files, "complex", B.COMPLEX_PATH)
    keyed_table_upsert(rejected, f"{table_path.rstrip('/')}-quarantine", ["path", "modified_at"], "reason", batch_id="files")
    changes = upsert_complexes_frame(files)
    keyed_table_upsert(changes, table_path, key="link", version="version", batch_id="files")
    return keyed_table_read(spark, table_path, key="link", version="version").drop("version")


def resume_flats_load(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """Planned flats listing pages that have no batch file yet."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    plan = L.plan_flats_pages(fetched, regions, limit)
    done = B.done_pages(S.flat_batch_files(spark, base_dir), B.FLAT_PATH)
    return plan.join(done, ["region", "page_num"], "left_anti")


def resume_complexes_load(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """Planned complexes listing pages that have no batch file yet."""
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    plan = L.plan_complexes_pages(fetched, regions, limit)
    done = B.done_pages(S.complex_batch_files(spark, base_dir), B.COMPLEX_PATH)
    return plan.join(done, ["region", "page_num"], "left_anti")


# Reference SQL (DuckDB) restating the validation and resume jobs.

QUARANTINE_BAD_BATCHES_SQL = r"""
WITH files AS (
    SELECT 'flat' AS kind, path, modified_at, length, content,
        regexp_full_match(path, 'cache/[^/]+/batches_load_[0-9]+\.txt') AS path_ok FROM flat_batch_files
    UNION ALL
    SELECT 'complex', path, modified_at, length, content,
        regexp_full_match(path, 'json/[^/]+/page_[0-9]+\.json') FROM complex_batch_files
),
checked AS (
    SELECT *, coalesce(
        json_valid(content) AND json_type(content) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                  lambda x: json_type(x) = 'OBJECT')), true),
        false) AS loadable
    FROM files
)
SELECT DISTINCT kind, path, modified_at,
    CASE WHEN NOT loadable THEN 'unparsable'
         WHEN NOT path_ok THEN 'bad_path'
         ELSE 'length_mismatch' END AS reason
FROM checked
WHERE NOT loadable OR NOT path_ok OR length <> octet_length(encode(content))
"""

RESUME_FLATS_LOAD_SQL = f"""
WITH plan AS ({PL.PLAN_FLATS_PAGES_SQL}),
done AS (
    SELECT DISTINCT regexp_extract(path, '^cache/([^/]+)/', 1) AS region,
        CAST(regexp_extract(path, '_([0-9]+)\\.txt$', 1) AS BIGINT) AS page_num
    FROM flat_batch_files WHERE regexp_full_match(path, 'cache/[^/]+/batches_load_[0-9]+\\.txt')
)
SELECT p.region, p.page_num, p.url FROM plan p ANTI JOIN done d USING (region, page_num)
"""

RESUME_COMPLEXES_LOAD_SQL = f"""
WITH plan AS ({PL.PLAN_COMPLEXES_PAGES_SQL}),
done AS (
    SELECT DISTINCT regexp_extract(path, '^json/([^/]+)/', 1) AS region,
        CAST(regexp_extract(path, '_([0-9]+)\\.json$', 1) AS BIGINT) AS page_num
    FROM complex_batch_files WHERE regexp_full_match(path, 'json/[^/]+/page_[0-9]+\\.json')
)
SELECT p.region, p.page_num, p.url FROM plan p ANTI JOIN done d USING (region, page_num)
"""

# Flat records of each path's latest version that parses, one row per object.
FLAT_RECORDS_CTE = r"""
latest AS (
    SELECT path, content FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, length DESC) AS rn
        FROM flat_batch_files
    ) WHERE rn = 1
),
valid AS (
    SELECT path, content FROM latest
    WHERE regexp_full_match(path, 'cache/[^/]+/batches_load_[0-9]+\.txt')
      AND coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true), false)
),
recs AS (
    SELECT regexp_extract(path, '^cache/([^/]+)/', 1) AS region,
        CAST(regexp_extract(path, '_([0-9]+)\.txt$', 1) AS BIGINT) AS page_num,
        unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS rec,
        CAST(generate_subscripts(CAST(json_extract(content, '$[*]') AS JSON[]), 1) - 1 AS INTEGER) AS idx
    FROM valid
)"""


def _field_list(key: str) -> str:
    """A record field as a list of strings: a string becomes a one-item list."""
    path = f"'$.\"{key}\"'"
    return (
        f"CASE json_type(json_extract(rec, {path})) WHEN 'VARCHAR' THEN [json_extract_string(rec, {path})] "
        f"WHEN 'ARRAY' THEN CAST(json_extract(rec, {path}) AS VARCHAR[]) END"
    )


_CLEAN_TEXT = "regexp_replace(array_to_string({x}, ', '), '[\\[\\]''\\\\' || chr(10) || ']', '', 'g')"

CLEAN_LIST_TEXT_SQL = f"""
WITH {FLAT_RECORDS_CTE}
SELECT region, page_num, idx, {_CLEAN_TEXT.format(x=_field_list(CL.DESCRIPTION))} AS description,
    {_CLEAN_TEXT.format(x=_field_list(CL.ADDRESS))} AS address
FROM recs
"""

SPLIT_METRO_SQL = f"""
WITH {FLAT_RECORDS_CTE},
m AS (SELECT region, page_num, idx, {_field_list(CL.METRO)} AS m FROM recs)
SELECT region, page_num, idx, coalesce(m[1], '') AS station,
    CASE WHEN len(m) >= 2 THEN m[2] ELSE '' END AS time,
    CASE WHEN len(m) >= 2 THEN m[-1] ELSE '' END AS extra
FROM m
"""

SPLIT_PRICE_SQL = f"""
WITH {FLAT_RECORDS_CTE},
p AS (
    SELECT region, page_num, idx, string_split_regex(
        regexp_replace(array_to_string({_field_list(CL.PRICE)}, chr(10)), '[()]', '', 'g'), '[\\t\\r\\n]') AS pieces
    FROM recs
)
SELECT region, page_num, idx, coalesce(pieces[1], '') AS total, coalesce(list_last(pieces), '') AS per_m2 FROM p
"""

SPLIT_DEADLINE_SQL = f"""
WITH {FLAT_RECORDS_CTE},
d AS (SELECT region, page_num, idx, {_field_list(CL.DEADLINE)} AS d FROM recs)
SELECT region, page_num, idx,
    CASE WHEN coalesce(len(d), 0) = 1 THEN replace(d[1], '[', '') ELSE '' END AS current,
    CASE WHEN coalesce(len(d), 0) >= 2 THEN d[1] ELSE '' END AS postponed,
    CASE WHEN coalesce(len(d), 0) >= 2 THEN d[-1] ELSE '' END AS changes
FROM d
"""

UPSERT_COMPLEXES_BY_LINK_SQL = r"""
WITH valid AS (
    SELECT path, modified_at, length, content FROM complex_batch_files
    WHERE regexp_full_match(path, 'json/[^/]+/page_[0-9]+\.json')
      AND coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true), false)
),
recs AS (
    SELECT path, modified_at, length, unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS rec,
        generate_subscripts(CAST(json_extract(content, '$[*]') AS JSON[]), 1) - 1 AS idx
    FROM valid
),
keyed AS (
    SELECT *, regexp_replace(json_extract_string(rec, '$."Ссылка"'), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS link
    FROM recs
)
SELECT link, json_extract_string(rec, '$."Наименование комплекса"') AS name,
    json_extract_string(rec, '$."В белом списке"') = 'W' AS white,
    json_extract_string(rec, '$."В чёрном списке"') = 'B' AS black,
    json_extract_string(rec, '$."Застройщик"."Название"') AS builder,
    regexp_extract(path, '^json/([^/]+)/', 1) AS region,
    CAST(regexp_extract(path, '_([0-9]+)\.json$', 1) AS BIGINT) AS page_num, modified_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY link ORDER BY modified_at DESC, length DESC, idx DESC) AS rn
    FROM keyed WHERE link IS NOT NULL AND link <> ''
) WHERE rn = 1
"""

SANITIZE_COLUMN_NAMES_SQL = f"""
WITH RECURSIVE {FLAT_RECORDS_CTE},
flat_keys AS (SELECT DISTINCT 'flat' AS source, unnest(json_keys(rec)) AS key FROM recs),
c_latest AS (
    SELECT path, content FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, length DESC) AS rn
        FROM complex_batch_files
    ) WHERE rn = 1
),
c_valid AS (
    SELECT content FROM c_latest
    WHERE regexp_full_match(path, 'json/[^/]+/page_[0-9]+\\.json')
      AND coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true), false)
),
c_recs AS (SELECT unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS rec FROM c_valid),
walk(path, v) AS (
    SELECT k, json_extract(rec, '$."' || replace(k, '"', '\\"') || '"') FROM (SELECT rec, unnest(json_keys(rec)) AS k FROM c_recs)
    UNION ALL
    SELECT path || '.' || k, json_extract(v, '$."' || replace(k, '"', '\\"') || '"')
    FROM (SELECT path, v, unnest(json_keys(v)) AS k FROM walk WHERE json_type(v) = 'OBJECT')
),
complex_keys AS (SELECT DISTINCT 'complex' AS source, path AS key FROM walk WHERE json_type(v) <> 'OBJECT'),
keys AS (SELECT * FROM flat_keys UNION ALL SELECT * FROM complex_keys),
named AS (
    SELECT source, key, regexp_replace(translate(key, '{CYRILLIC}', '{LATIN}'), '[^_a-zA-Z0-9]+', '_', 'g') AS base
    FROM keys
)
SELECT source, key, CASE WHEN n = 1 THEN base ELSE base || '_' || CAST(n AS VARCHAR) END AS column_name FROM (
    SELECT *, row_number() OVER (PARTITION BY source, lower(base) ORDER BY key) AS n FROM named
)
"""

# Versions that load: a JSON array of objects (torn files are skipped).
_LOADABLE_FLAT_FILES = """FROM flat_batch_files
        WHERE coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                      lambda x: json_type(x) = 'OBJECT')), true), false)"""

_FIELDS_MAP = """map_from_entries(list_transform(json_keys(rec), lambda k: {'key': k, 'value':
    CASE json_type(json_extract(rec, '$."' || replace(k, '"', '\\\\"') || '"'))
        WHEN 'VARCHAR' THEN [json_extract_string(rec, '$."' || replace(k, '"', '\\\\"') || '"')]
        ELSE CAST(json_extract(rec, '$."' || replace(k, '"', '\\\\"') || '"') AS VARCHAR[]) END}))"""

LOAD_FLAT_BATCHES_SQL = f"""
WITH {FLAT_RECORDS_CTE}
SELECT region, page_num, idx, {_FIELDS_MAP} AS fields FROM recs
"""

REFRESH_FLATS_FROM_BATCHES_SQL = f"""
WITH {FLAT_RECORDS_CTE.replace("FROM flat_batch_files", _LOADABLE_FLAT_FILES)}
SELECT region, page_num, {_FIELDS_MAP} AS fields FROM recs
"""

LOAD_COMPLEX_BATCHES_SQL = r"""
WITH latest AS (
    SELECT path, content FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, length DESC) AS rn
        FROM complex_batch_files
    ) WHERE rn = 1
),
valid AS (
    SELECT path, content FROM latest
    WHERE regexp_full_match(path, 'json/[^/]+/page_[0-9]+\.json')
      AND coalesce(json_valid(content) AND json_type(content) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(content, '$[*]') AS JSON[]),
                                                    lambda x: json_type(x) = 'OBJECT')), true), false)
),
recs AS (
    SELECT regexp_extract(path, '^json/([^/]+)/', 1) AS region,
        CAST(regexp_extract(path, '_([0-9]+)\.json$', 1) AS BIGINT) AS page_num,
        unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS rec,
        CAST(generate_subscripts(CAST(json_extract(content, '$[*]') AS JSON[]), 1) - 1 AS INTEGER) AS idx
    FROM valid
)
SELECT region, page_num, idx,
    json_extract_string(rec, '$."Наименование комплекса"') AS name,
    json_extract_string(rec, '$."Ссылка"') AS link,
    json_extract_string(rec, '$."В белом списке"') AS white,
    json_extract_string(rec, '$."В чёрном списке"') AS black,
    TRY_CAST(json_extract(rec, '$."Народный рейтинг"."Агрегированый рейтинг"') AS DOUBLE) AS people_score,
    TRY_CAST(json_extract(rec, '$."Народный рейтинг"."Максимально возможный агрегированный рейтинг"') AS BIGINT) AS people_max,
    json_extract_string(rec, '$."Застройщик"."Название"') AS builder_name,
    json_extract_string(rec, '$."Адрес"."Адрес"') AS address,
    json_extract_string(rec, '$."Статус продаж"') AS sales_status,
    CAST(rec AS VARCHAR) AS record
FROM recs
"""
