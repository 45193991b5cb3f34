"""Jobs over flat detail pages: fields, reports and the wide flats table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.functions.text import CYRILLIC, LATIN, leading_int, money, transliterate, ustrip
from estatelens.operators import cleaning as CL
from estatelens.operators import complexes as C
from estatelens.operators import flats as FL
from estatelens.operators import listings as L
from estatelens.operators import pages as P
from estatelens.operators.elements import select_elements
from estatelens.operators.reshape import collect_keys, map_keys, unique_names
from estatelens.operators.series import consecutive_pairs
from estatelens.plans.complexes import BUILDER_INFO_SQL as _BUILDER_INFO_SQL
from estatelens.plans.listings import latest_keys
from estatelens.session import ensure_checkpoint_dir, scratch_path
from estatelens.sinks.tables import save_table
from estatelens.sources import tables as S

WALKING = "пешком"


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)


def flat_main_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main labelled fields of every current flat page as label -> text items."""
    d = FL.flat_details(S.fetched_pages(spark, base_dir))
    return d.select("url", F.col("main").alias("fields"), F.col("has_info").alias("has_block"))


def flat_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description paragraphs of every current flat page."""
    return FL.flat_details(S.fetched_pages(spark, base_dir)).select("url", "description")


def flat_house_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optional house-information pairs of every current flat page."""
    d = FL.flat_details(S.fetched_pages(spark, base_dir))
    return d.select("url", F.explode("house").alias("h")).select(
        "url", F.col("h.label").alias("label"), F.col("h.value").alias("value")
    )


def merge_flat_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main, description and house fields of each flat as one record map."""
    d = FL.with_merged_fields(FL.flat_details(S.fetched_pages(spark, base_dir)))
    return d.select("url", "fields")


BLOCK_SELECTORS = {
    "info": Selector(tag="div", id="info-about"),
    "house": Selector(tag="div", cls="card-info gkh_house_info"),
    "params": Selector(tag="div", id="parameters-block"),
    "name": Selector(tag="div", cls="name"),
    "value": Selector(tag="div", cls="value"),
    "header": Selector(tag="div", cls="field_header"),
    "field": Selector(tag="div", cls="field_value"),
}
# Labelled blocks: (block name, block selector, label selector, value selector).
BLOCKS = [
    ("info-about", "info", "name", "value"),
    ("gkh_house_info", "house", "header", "field"),
    ("parameters-block", "params", "name", "value"),
]


def labelled_blocks(fetched: DataFrame) -> DataFrame:
    """Per current detail page and labelled block present: its kept pairs.

    Columns: url, block, pairs (array<struct<label, value>>)."""
    pages = P.latest_pages(
        fetched, F.col("url").contains(FL.FLAT_MARKER) | F.col("url").contains(C.COMPLEX_MARKER)
    )
    el = select_elements(pages.select("url", "html"), BLOCK_SELECTORS)
    nodes = F.col("nodes")
    el = el.select("url", "nodes", *[N.first_of(nodes, sel).alias(f"b_{sel}") for _, sel, _, _ in BLOCKS])
    blocks = []
    for name, sel, lab, val in BLOCKS:
        b = F.col(f"b_{sel}")
        pairs = N.pair_by_position(F.transform(N.inside(nodes, lab, b), N.text), N.inside(nodes, val, b))
        blocks.append(
            F.when(
                b.isNotNull(),
                F.struct(
                    F.lit(name).alias("block"),
                    F.transform(
                        pairs,
                        lambda e: F.struct(e["label"].alias("label"), ustrip(N.text(e["value"])).alias("value")),
                    ).alias("pairs"),
                ),
            )
        )
    return el.select("url", F.explode(F.array_compact(F.array(*blocks))).alias("b")).select(
        "url", "b.block", "b.pairs"
    )


def pair_labels_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-value pairs of every labelled block of flat and complex pages."""
    b = labelled_blocks(S.fetched_pages(spark, base_dir))
    return b.select("url", "block", F.explode("pairs").alias("p")).select(
        "url", "block", F.col("p.label").alias("label"), F.col("p.value").alias("value")
    )


def field_label_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many pages carry each label of each block, and the share of the
    pages having that block."""
    ensure_checkpoint_dir(spark)
    # The narrow label rows are counted twice; the pages are parsed once.
    b = labelled_blocks(S.fetched_pages(spark, base_dir)).select("url", "block", "pairs.label").checkpoint()
    per_block = b.groupBy("block").agg(F.count_distinct("url").alias("with_block"))
    labels = (
        b.select("url", "block", F.explode("label").alias("label"))
        .groupBy("block", "label")
        .agg(F.count_distinct("url").alias("pages"))
    )
    return labels.join(per_block, "block").select(
        "block", "label", "pages", (F.col("pages") / F.col("with_block")).alias("share")
    )


def transliterate_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct field label and its Latin transliteration."""
    b = labelled_blocks(S.fetched_pages(spark, base_dir))
    labels = b.select(F.explode("pairs.label").alias("label")).distinct()
    return labels.select("label", transliterate(F.col("label")).alias("latin"))


def _flats_with_region(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    d = FL.flat_details(fetched).select("url", "main", "complex_link")
    return P.with_region(d, regions)


def _per_m2(main: Column) -> Column:
    return money(CL.split_price(main[CL.PRICE])["per_m2"])


def _single(items: Column) -> Column:
    return F.array_join(items, ", ")


def flats_price_per_m2_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking price per m² of current flats by region and room count."""
    d = _flats_with_region(*_inputs(spark, base_dir))
    d = d.select(
        "region", _single(F.col("main")[CL.ROOMS]).alias("rooms"), _per_m2(F.col("main")).alias("ppm")
    ).where(F.col("ppm").isNotNull())
    return d.groupBy("region", "rooms").agg(
        F.count("*").alias("flats"),
        F.min("ppm").alias("min_ppm"),
        F.max("ppm").alias("max_ppm"),
        F.avg("ppm").alias("avg_ppm"),
        F.percentile(F.col("ppm"), F.lit(0.5)).alias("median_ppm"),
    )


def approx_price_per_m2_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate deciles and median of asking price per m² by region."""
    d = _flats_with_region(*_inputs(spark, base_dir))
    d = d.select("region", _per_m2(F.col("main")).alias("ppm")).where(F.col("ppm").isNotNull())
    q = F.percentile_approx("ppm", [0.1, 0.5, 0.9], 10_000)
    return d.groupBy("region").agg(F.count("*").alias("flats"), q.alias("q")).select(
        "region", "flats", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def metro_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current flats per metro station, walking minutes and walking share."""
    d = _flats_with_region(*_inputs(spark, base_dir)).where(
        F.col("main")[CL.METRO].isNotNull()
    )
    m = CL.split_metro(F.col("main")[CL.METRO])
    d = d.select(
        "region",
        m["station"].alias("station"),
        leading_int(m["time"]).alias("minutes"),
        (m["extra"] == WALKING).alias("walk"),
    )
    return d.groupBy("region", "station").agg(
        F.count("*").alias("flats"),
        F.min("minutes").alias("min_minutes"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY minutes)").cast("bigint").alias("median_minutes"),
        (F.count_if("walk") / F.count("*")).alias("walk_share"),
    )


def deadline_postponements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flats whose completion deadline was postponed, per region and complex."""
    d = _flats_with_region(*_inputs(spark, base_dir))
    d = d.select(
        "region",
        _single(F.col("main")[CL.COMPLEX]).alias("complex"),
        (F.coalesce(F.size(F.col("main")[CL.DEADLINE]), F.lit(0)) >= 2).alias("postponed"),
    )
    return d.groupBy("region", "complex").agg(
        F.count("*").alias("flats"), F.count_if("postponed").alias("postponed")
    ).withColumn("share", F.col("postponed") / F.col("flats"))


def _fetch_prices(fetched: DataFrame) -> DataFrame:
    split = CL.split_price(F.split(F.col("price_text"), "\n", -1))
    return FL.flat_fetch_prices(fetched).select(
        "url",
        "page_id",
        "fetched_at",
        F.when(F.col("price_text").isNotNull(), money(split["total"])).alias("price"),
        F.when(F.col("price_text").isNotNull(), money(split["per_m2"])).alias("per_m2"),
    )


def price_changes_between_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking-price changes between consecutive successful fetches of a flat."""
    ensure_checkpoint_dir(spark)
    # The narrow price series feeds three branches of the pairing; parse once.
    prices = _fetch_prices(S.fetched_pages(spark, base_dir)).checkpoint()
    pairs = consecutive_pairs(prices, "url", "fetched_at", "page_id", ["price"])
    return pairs.where(
        F.col("prev.price").isNotNull()
        & F.col("cur.price").isNotNull()
        & (F.col("prev.price") != F.col("cur.price"))
    ).select(
        "url",
        F.col("prev.fetched_at").alias("old_at"),
        F.col("cur.fetched_at").alias("new_at"),
        F.col("prev.price").alias("old_price"),
        F.col("cur.price").alias("new_price"),
        (F.col("cur.price") - F.col("prev.price")).alias("delta"),
    )


def flats_joined_to_complexes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current flat with the complex page its flat page links to."""
    fetched, regions = _inputs(spark, base_dir)
    flats = _flats_with_region(fetched, regions).select(
        "url",
        F.when(F.col("main")[f"{FL.MAIN_PREFIX}Комплекс"].isNotNull(), F.concat("root_url", "complex_link")).alias(
            "complex_url"
        ),
    )
    complexes = C.complex_details(fetched).select(
        F.col("url").alias("complex_url"),
        F.col("h1").alias("complex_name"),
        F.col("builder.name").alias("builder"),
    )
    have = latest_keys(fetched).select(F.col("url").alias("complex_url"), F.lit(True).alias("has_page"))
    # Flats without a link look for a page of their own; else they would all meet in one task of the joins.
    has_link = F.col("flat_link").isNotNull()
    flats = flats.select("url", F.col("complex_url").alias("flat_link"), F.coalesce("complex_url", "url").alias("complex_url"))
    return flats.join(have, "complex_url", "left").join(complexes, "complex_url", "left").select(
        "url",
        F.col("flat_link").alias("complex_url"),
        (has_link & F.coalesce("has_page", F.lit(False))).alias("has_complex_page"),
        F.when(has_link, F.col("complex_name")).alias("complex_name"),
        F.when(has_link, F.col("builder")).alias("builder"),
    )


def approx_distinct_flats_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct successfully fetched flat URLs per region."""
    fetched, regions = _inputs(spark, base_dir)
    ok = P.successful(fetched.select("url", "http_status", "html")).where(
        F.col("url").contains(FL.FLAT_MARKER)
    ).select("url")
    tagged = P.with_region(ok, regions).where(F.col("region").isNotNull())
    return tagged.groupBy("region").agg(
        F.approx_count_distinct("url", 0.005).cast("double").alias("est_flats")
    )


def _utc_midnight_micros(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def flat_snapshot_diff_frame(fetched: DataFrame, regions: DataFrame, day: dt.date) -> DataFrame:
    """Flats new or repriced between the snapshots at the start of ``day`` and
    at the start of the next day. Columns: url, region, change, old_price,
    new_price, snapshot_date."""
    t1 = _utc_midnight_micros(day)
    t2 = t1 + 86_400_000_000
    order = F.struct("fetched_at", "page_id")
    flats = P.successful(fetched).where(F.col("url").contains(FL.FLAT_MARKER)).withColumn("_us", F.unix_micros("fetched_at"))
    # Only the last fetch before either time is parsed, not a flat's whole history.
    last = flats.groupBy("url").agg(*(F.max_by("page_id", F.when(F.col("_us") < t, order)).alias(f"p{t}") for t in (t1, t2)))
    wanted = last.select(F.explode(F.array_distinct(F.array(f"p{t1}", f"p{t2}"))).alias("page_id")).where("page_id is not null")
    prices = _fetch_prices(fetched.join(wanted, "page_id", "left_semi")).withColumn("_us", F.unix_micros("fetched_at"))
    snap = prices.groupBy("url").agg(
        F.max_by(F.struct("price"), F.when(F.col("_us") < t1, order)).alias("s1"),
        F.max_by(F.struct("price"), F.when(F.col("_us") < t2, order)).alias("s2"),
    ).where(F.col("s2").isNotNull())
    changed = snap.where(F.col("s1").isNull() | ~F.col("s1.price").eqNullSafe(F.col("s2.price")))
    out = changed.select(
        "url",
        F.when(F.col("s1").isNull(), "new").otherwise("changed").alias("change"),
        F.col("s1.price").alias("old_price"),
        F.col("s2.price").alias("new_price"),
    )
    return P.with_region(out, regions).select(
        "url", "region", "change", "old_price", "new_price", F.lit(day.isoformat()).cast("date").alias("snapshot_date")
    )


def last_fetch_day(fetched: DataFrame) -> dt.date:
    """UTC date of the newest fetch (one scalar)."""
    micros = fetched.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    return dt.datetime.fromtimestamp(micros / 1_000_000, tz=dt.timezone.utc).date()


def build_flats_frame(fetched: DataFrame, regions: DataFrame, limit: int = 0) -> DataFrame:
    """The wide flats table: one cleaned row per flat link on a planned
    listing page, Latin column names, ``errors`` naming missing parts."""
    plan = L.plan_flats_pages(fetched, regions, limit).select("region", "page_num")
    links = L.extract_flat_links(fetched, regions).join(plan, ["region", "page_num"], "left_semi")
    details = FL.with_merged_fields(FL.flat_details(fetched))
    rows = links.join(
        details.select("url", F.lit(True).alias("has_page"), "has_info", "has_bottom", "fields"),
        "url",
        "left",
    )
    has_page = F.coalesce(F.col("has_page"), F.lit(False))
    rows = rows.withColumn(
        "errors",
        F.array_compact(
            F.array(
                F.when(~has_page, F.lit("page")),
                F.when(has_page & ~F.col("has_info"), F.lit("info-about")),
                F.when(has_page & ~F.col("has_bottom"), F.lit("bottom-text")),
            )
        ),
    ).checkpoint()
    keys = sorted({*collect_keys(map_keys(rows, "fields")), CL.ADDRESS, CL.DESCRIPTION, CL.METRO})
    cols = CL.cleaned_columns(F.col("fields"), keys)
    # Splits of a page without its labelled block stay NULL, like its fields.
    has_block = F.coalesce(F.col("has_info"), F.lit(False))
    for name in CL.SPLIT_COLUMNS:
        if name in cols:
            cols[name] = F.when(has_block, cols[name])
    fixed = ["region", "page_num", "pos", "url", "errors"]
    names = unique_names(list(cols) + fixed)
    return rows.select(
        "region", "page_num", "pos", "url", *[c.alias(names[k]) for k, c in cols.items()], "errors"
    )


def build_flats_table(
    spark: SparkSession, base_dir: str, limit: int = 0, path: str | None = None
) -> DataFrame:
    """The flats table for all regions from count, listing and detail pages,
    written as Parquet at ``path`` (overwriting) and read back."""
    ensure_checkpoint_dir(spark)
    path = path or scratch_path(spark, "flats_table")
    save_table(build_flats_frame(*_inputs(spark, base_dir), limit=limit), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for flat page blocks, reading their regular markup.

_FLAT_PAGES_CTE = """
ok AS (
    SELECT DISTINCT page_id, url, fetched_at, html FROM fetched_pages
    WHERE http_status = 200 AND html IS NOT NULL AND contains(url, '/flats/')
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok
    ) WHERE rn = 1
)"""

_STRIP = "regexp_replace({x}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')"

FLAT_DESCRIPTION_SQL = f"""
WITH {_FLAT_PAGES_CTE}
SELECT url, CASE WHEN contains(html, '<div id="bottom-text">') THEN
    list_filter(list_transform(
        regexp_extract_all(regexp_extract(html, '<div id="bottom-text">(.*?)</div>', 1, 's'), '<p>(.*?)</p>', 1, 's'),
        lambda x: {_STRIP.format(x="x")}), lambda x: x <> '') END AS description
FROM latest
"""

FLAT_HOUSE_FIELDS_SQL = f"""
WITH {_FLAT_PAGES_CTE},
h AS (
    SELECT url, regexp_extract(html, '<div class="card-info gkh_house_info">(.*?)</div></div>', 1, 's') AS block
    FROM latest WHERE contains(html, '<div class="card-info gkh_house_info">')
),
pairs AS (
    SELECT url, unnest(regexp_extract_all(block || '</div>',
        '<div class="field_header">(.*?)</div><div class="field_value">(.*?)</div>', ['label', 'value'], 's')) AS p,
        generate_subscripts(regexp_extract_all(block || '</div>',
        '<div class="field_header">(.*?)</div><div class="field_value">(.*?)</div>', ['label', 'value'], 's'), 1) AS i
    FROM h
)
SELECT url, 'sub_' || p.label AS label, {_STRIP.format(x="p.value")} AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY url, p.label ORDER BY i DESC) AS last FROM pairs
) WHERE last = 1
"""

# Main fields of each current flat page as rows (url, region, label, items):
# the value's text nodes, each stripped, blanks dropped; a repeated label
# keeps its last value.
_DECODE = (
    "replace(replace(replace(replace(replace(replace(replace(replace({x}, '&#10;', chr(10)), "
    "'&#9;', chr(9)), '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&#39;', ''''), "
    "'&amp;', '&')"
)

_MONEY = (
    "TRY_CAST(replace(replace(regexp_extract({x}, '^([0-9][0-9 ' || chr(160) || ']*)', 1), ' ', ''), "
    "chr(160), '') AS BIGINT)"
)

def flat_fields_cte(pages: str) -> str:
    """Field rows and prices of the flat pages in CTE ``pages`` (``latest`` or
    ``ok``), keyed by url and page_id."""
    return f"""{_FLAT_PAGES_CTE},
tagged AS (
    SELECT l.url, l.page_id, l.fetched_at, l.html, r.region FROM {pages} l
    LEFT JOIN site_regions r ON starts_with(l.url, r.root_url || '/')
),
info AS (
    SELECT url, page_id, region, regexp_extract(html, '<div id="info-about">(.*?)</div></div>', 1, 's') || '</div>' AS block
    FROM tagged WHERE contains(html, '<div id="info-about">')
),
raw_pairs AS (
    SELECT url, page_id, region,
        unnest(regexp_extract_all(block, '<div class="name">(.*?)</div><div class="value">(.*?)</div>',
            ['label', 'value'], 's')) AS p,
        generate_subscripts(regexp_extract_all(block, '<div class="name">(.*?)</div><div class="value">(.*?)</div>',
            ['label', 'value'], 's'), 1) AS i
    FROM info
),
fields AS (
    SELECT url, page_id, region, label, list_filter(list_transform(regexp_split_to_array(value, '<[^>]*>'),
        lambda x: {_STRIP.format(x=_DECODE.format(x="x"))}), lambda x: x <> '') AS items
    FROM (
        SELECT url, page_id, region, p.label AS label, p.value AS value,
            row_number() OVER (PARTITION BY url, page_id, p.label ORDER BY i DESC) AS last
        FROM raw_pairs
    ) WHERE last = 1
),
flats AS (
    SELECT t.url, t.page_id, t.fetched_at, t.region,
        max(items) FILTER (WHERE label = 'Цена') AS price,
        max(items) FILTER (WHERE label = 'Комнат') AS rooms,
        max(items) FILTER (WHERE label = 'Метро') AS metro,
        max(items) FILTER (WHERE label = 'Комплекс') AS complex,
        max(items) FILTER (WHERE label = 'Срок сдачи') AS deadline
    FROM tagged t LEFT JOIN fields f USING (url, page_id) GROUP BY t.url, t.page_id, t.fetched_at, t.region
),
priced AS (
    SELECT *, {_MONEY.format(x="list_last(pieces)")} AS ppm, {_MONEY.format(x="pieces[1]")} AS total
    FROM (SELECT *, string_split_regex(regexp_replace(array_to_string(price, chr(10)), '[()]', '', 'g'),
        '[\\t\\r\\n]') AS pieces FROM flats)
)"""


_FLAT_FIELDS_CTE = flat_fields_cte("latest")

FLATS_PRICE_PER_M2_BY_REGION_SQL = f"""
WITH {_FLAT_FIELDS_CTE}
SELECT region, array_to_string(rooms, ', ') AS rooms, count(*) AS flats, min(ppm) AS min_ppm, max(ppm) AS max_ppm,
    avg(ppm) AS avg_ppm, quantile_cont(ppm, 0.5) AS median_ppm
FROM priced WHERE ppm IS NOT NULL GROUP BY region, array_to_string(rooms, ', ')
"""

DEADLINE_POSTPONEMENTS_SQL = f"""
WITH {_FLAT_FIELDS_CTE}
SELECT region, array_to_string(complex, ', ') AS complex, count(*) AS flats,
    count(*) FILTER (WHERE len(deadline) >= 2) AS postponed,
    count(*) FILTER (WHERE len(deadline) >= 2) / count(*) AS share
FROM flats GROUP BY region, array_to_string(complex, ', ')
"""

METRO_STATION_SUMMARY_SQL = f"""
WITH {_FLAT_FIELDS_CTE},
m AS (
    SELECT region, coalesce(metro[1], '') AS station,
        CASE WHEN len(metro) >= 2 THEN metro[2] ELSE '' END AS time,
        CASE WHEN len(metro) >= 2 THEN metro[-1] ELSE '' END AS extra
    FROM flats WHERE metro IS NOT NULL
)
SELECT region, station, count(*) AS flats,
    min(TRY_CAST(regexp_extract(time, '^([0-9]+)', 1) AS BIGINT)) AS min_minutes,
    quantile_disc(TRY_CAST(regexp_extract(time, '^([0-9]+)', 1) AS BIGINT), 0.5) AS median_minutes,
    count(*) FILTER (WHERE extra = 'пешком') / count(*) AS walk_share
FROM m GROUP BY region, station
"""

PRICE_CHANGES_BETWEEN_FETCHES_SQL = f"""
WITH {flat_fields_cte("ok")},
series AS (
    SELECT url, fetched_at, total,
        lag(total) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev_total,
        lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev_at
    FROM priced
)
SELECT url, prev_at AS old_at, fetched_at AS new_at, prev_total AS old_price, total AS new_price,
    total - prev_total AS delta
FROM series WHERE prev_total IS NOT NULL AND total IS NOT NULL AND prev_total <> total
"""

FLATS_JOINED_TO_COMPLEXES_SQL = f"""
WITH {_FLAT_PAGES_CTE},
t AS (
    SELECT l.url, r.root_url, regexp_extract(l.html, '<div id="info-about">(.*?)</div></div>', 1, 's') || '</div>' AS block,
        contains(l.html, '<div id="info-about">') AS has_info
    FROM latest l LEFT JOIN site_regions r ON starts_with(l.url, r.root_url || '/')
),
v AS (
    SELECT url, root_url,
        list_last(regexp_extract_all(block, '<div class="name">Комплекс</div><div class="value">(.*?)</div>', 1, 's')) AS val
    FROM t
),
links AS (
    SELECT url, CASE WHEN val IS NOT NULL AND regexp_matches(val, '<a [^>]*href="')
        THEN root_url || regexp_extract(val, '<a [^>]*href="([^"]*)"', 1) END AS complex_url
    FROM v
),
good AS (SELECT DISTINCT url FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL),
cpages AS (
    SELECT * FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL AND contains(url, '/zhk/')
    ) WHERE rn = 1
),
names AS (
    SELECT url AS complex_url, CASE WHEN contains(html, '<h1>') THEN regexp_replace(
        regexp_extract(html, '<h1>(.*?)</h1>', 1, 's'), '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g') END AS complex_name
    FROM cpages
),
builders AS (SELECT url AS complex_url, name AS builder FROM ({_BUILDER_INFO_SQL}))
SELECT l.url, l.complex_url, g.url IS NOT NULL AS has_complex_page, n.complex_name, b.builder
FROM links l LEFT JOIN good g ON g.url = l.complex_url
LEFT JOIN names n USING (complex_url) LEFT JOIN builders b USING (complex_url)
"""

FLAT_SNAPSHOT_DIFF_SQL = f"""
WITH {flat_fields_cte("ok")},
day AS (SELECT CAST(max(timezone('UTC', fetched_at)) AS DATE) AS d FROM fetched_pages),
bounds AS (
    SELECT make_timestamptz(year(d), month(d), day(d), 0, 0, 0.0, 'UTC') AS t1,
        make_timestamptz(year(d), month(d), day(d), 0, 0, 0.0, 'UTC') + INTERVAL 1 DAY AS t2 FROM day
),
snap AS (
    SELECT p.url,
        arg_max(p.total, (p.fetched_at, p.page_id)) FILTER (WHERE p.fetched_at < b.t1) AS old_price,
        count(*) FILTER (WHERE p.fetched_at < b.t1) AS n1,
        arg_max(p.total, (p.fetched_at, p.page_id)) FILTER (WHERE p.fetched_at < b.t2) AS new_price,
        count(*) FILTER (WHERE p.fetched_at < b.t2) AS n2
    FROM priced p, bounds b GROUP BY p.url
)
SELECT s.url, r.region, CASE WHEN n1 = 0 THEN 'new' ELSE 'changed' END AS change,
    CASE WHEN n1 > 0 THEN old_price END AS old_price, new_price
FROM snap s LEFT JOIN site_regions r ON starts_with(s.url, r.root_url || '/')
WHERE n2 > 0 AND (n1 = 0 OR old_price IS DISTINCT FROM new_price)
"""

# Label/value pairs of the three labelled blocks of current detail pages. The
# parameters block holds nested markup, so it is cut at each label instead of
# matching closing tags.
_PAIRS_CTE = r"""
ok2 AS (
    SELECT DISTINCT page_id, url, fetched_at, html FROM fetched_pages
    WHERE http_status = 200 AND html IS NOT NULL AND (contains(url, '/flats/') OR contains(url, '/zhk/'))
),
pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok2
    ) WHERE rn = 1
),
blocks AS (
    SELECT url, 'info-about' AS block,
        regexp_extract_all(regexp_extract(html, '<div id="info-about">(.*?)</div></div>', 1, 's') || '</div>',
            '<div class="name">(.*?)</div><div class="value">(.*?)</div>', ['label', 'value'], 's') AS pairs
    FROM pages WHERE contains(html, '<div id="info-about">')
    UNION ALL
    SELECT url, 'gkh_house_info',
        regexp_extract_all(regexp_extract(html, '<div class="card-info gkh_house_info">(.*?)</div></div>', 1, 's') || '</div>',
            '<div class="field_header">(.*?)</div><div class="field_value">(.*?)</div>', ['label', 'value'], 's')
    FROM pages WHERE contains(html, '<div class="card-info gkh_house_info">')
    UNION ALL
    SELECT url, 'parameters-block', list_transform(
        string_split(split_part(split_part(split_part(html, '<div id="parameters-block">', 2),
            '<div class="card-info deadline">', 1), '<div class="card-info description">', 1),
            '<div class="name">')[2:],
        lambda c: {'label': split_part(c, '</div>', 1),
                   'value': regexp_replace(split_part(c, '<div class="value">', 2), '(</div>)+$', '')})
    FROM pages WHERE contains(html, '<div id="parameters-block">')
),
rows AS (
    SELECT url, block, unnest(pairs) AS p, generate_subscripts(pairs, 1) AS i FROM blocks
),
kept AS (
    SELECT url, block, p.label AS label,
        regexp_replace(regexp_replace(replace(replace(regexp_replace(p.value, '<[^>]*>', '', 'g'), '&#10;', chr(10)), '&#9;', chr(9)),
            '^[\s\x{a0}]+', '', 'g'), '[\s\x{a0}]+$', '', 'g') AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY url, block, p.label ORDER BY i DESC) AS last FROM rows)
    WHERE last = 1
)"""

PAIR_LABELS_VALUES_SQL = f"""
WITH {_PAIRS_CTE}
SELECT url, block, label, value FROM kept
"""

FIELD_LABEL_FREQUENCIES_SQL = f"""
WITH {_PAIRS_CTE},
per_block AS (SELECT block, count(DISTINCT url) AS with_block FROM blocks GROUP BY block)
SELECT k.block, k.label, count(DISTINCT k.url) AS pages, count(DISTINCT k.url) / any_value(b.with_block) AS share
FROM kept k JOIN per_block b USING (block) GROUP BY k.block, k.label
"""

TRANSLITERATE_LABELS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT DISTINCT label, translate(label, '{CYRILLIC}', '{LATIN}') AS latin FROM kept
"""

FLAT_MAIN_FIELDS_SQL = f"""
WITH {_FLAT_FIELDS_CTE},
m AS (SELECT url, map_from_entries(list({{'key': 'main_' || label, 'value': items}})) AS fields FROM fields GROUP BY url),
b AS (SELECT url, contains(html, '<div id="info-about">') AS has_block FROM latest)
SELECT b.url, CASE WHEN b.has_block THEN coalesce(m.fields, MAP {{}}) END AS fields, b.has_block
FROM b LEFT JOIN m USING (url)
"""

MERGE_FLAT_FIELDS_SQL = f"""
WITH {_FLAT_FIELDS_CTE},
desc_rows AS (
    SELECT url, 'desc_Описание квартиры' AS key, list_filter(list_transform(
        regexp_extract_all(regexp_extract(html, '<div id="bottom-text">(.*?)</div>', 1, 's'), '<p>(.*?)</p>', 1, 's'),
        lambda x: {_STRIP.format(x="x")}), lambda x: x <> '') AS value, 2 AS prio
    FROM latest WHERE contains(html, '<div id="bottom-text">')
),
house AS ({FLAT_HOUSE_FIELDS_SQL}),
entries AS (
    SELECT url, 'main_' || label AS key, items AS value, 1 AS prio FROM fields
    UNION ALL SELECT url, key, value, prio FROM desc_rows
    UNION ALL SELECT url, label, [value], 3 FROM house
),
kept AS (
    SELECT url, key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY url, key ORDER BY prio DESC) AS r FROM entries
    ) WHERE r = 1
),
m AS (SELECT url, map_from_entries(list({{'key': key, 'value': value}})) AS fields FROM kept GROUP BY url)
SELECT l.url, coalesce(m.fields, MAP {{}}) AS fields FROM latest l LEFT JOIN m USING (url)
"""
