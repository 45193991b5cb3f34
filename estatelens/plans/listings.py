"""Jobs over the fetch log and listing pages.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.operators import listings as L
from estatelens.operators import pages as P
from estatelens.operators.complexes import COMPLEX_MARKER
from estatelens.operators.elements import select_elements
from estatelens.operators.flats import FLAT_MARKER
from estatelens.operators.pagers import reachable_pages
from estatelens.session import ensure_checkpoint_dir
from estatelens.sources import tables as S


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)


def latest_fetch_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current page of every URL: the input each extraction joins to."""
    return P.latest_fetch_per_url(S.fetched_pages(spark, base_dir))


def page_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region, page kind and listing page number of every fetched URL."""
    return P.page_regions(*_inputs(spark, base_dir))


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def fetch_failures_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch attempts, successes and failing statuses per region, kind and day."""
    fetched, regions = _inputs(spark, base_dir)
    narrow = fetched.select(
        "page_id",
        "url",
        "fetched_at",
        "http_status",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
    ).dropDuplicates(["page_id"])
    tagged = P.tagged(narrow, regions)
    return (
        tagged.groupBy("region", "kind", utc_day(F.col("fetched_at")).alias("day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("ok").alias("ok"),
            F.array_sort(F.collect_set(F.when(F.col("http_status") != 200, F.col("http_status")))).alias(
                "statuses"
            ),
        )
        .select(
            "region",
            "kind",
            "day",
            "attempts",
            "ok",
            (F.col("attempts") - F.col("ok")).alias("failed"),
            "statuses",
        )
    )


def extract_flat_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat links of every current flats listing page, in page order."""
    return L.extract_flat_links(*_inputs(spark, base_dir))


def extract_complex_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complex cards with a title link on every current complexes listing page."""
    return L.extract_complex_cards(*_inputs(spark, base_dir))


def flag_complex_badges(spark: SparkSession, base_dir: str) -> DataFrame:
    """White- and black-list flags of each complex card, from its own badges."""
    return L.flag_complex_badges(*_inputs(spark, base_dir))


def normalize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complex card names before and after whitespace normalisation."""
    return L.normalize_card_names(*_inputs(spark, base_dir))


def flats_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertised flat total and last flats listing page per region."""
    return L.flats_page_count(*_inputs(spark, base_dir))


def complexes_page_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last complexes listing page per region, as the pagers show it."""
    return L.complexes_page_count(*_inputs(spark, base_dir))


def plan_flats_pages(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """Flats listing pages to read per region."""
    return L.plan_flats_pages(*_inputs(spark, base_dir), limit=limit)


def plan_complexes_pages(spark: SparkSession, base_dir: str, limit: int = 0) -> DataFrame:
    """Complexes listing pages to read per region."""
    return L.plan_complexes_pages(*_inputs(spark, base_dir), limit=limit)


def dedupe_flat_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One listing per flat URL: where it first appears and how often."""
    links = L.extract_flat_links(*_inputs(spark, base_dir))
    first = F.min(F.struct("page_num", "pos", "region"))
    return (
        links.groupBy("url")
        .agg(
            first.alias("f"),
            F.count("*").alias("times_listed"),
            F.count_distinct("page_num").alias("pages"),
        )
        .select(
            "url",
            F.col("f.region").alias("region"),
            F.col("f.page_num").alias("first_page"),
            F.col("f.pos").alias("first_pos"),
            "times_listed",
            "pages",
        )
    )


def discover_complex_listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complex listing pages reachable from page 1 by following pagers, with
    the fewest steps to each."""
    ensure_checkpoint_dir(spark)
    fetched, regions = _inputs(spark, base_dir)
    links = L.pager_values(fetched, regions).select("region", "page_num", F.explode("pager").alias("to"))
    start = regions.where(F.col("lists_complexes")).select("region", F.lit(1).cast("bigint").alias("page_num"))
    reached = reachable_pages(links, start)
    ok_urls = P.successful(fetched.select("url", "http_status", "html")).select("url").distinct()
    r = regions.select("region", "root_url")
    with_url = reached.join(r, "region").withColumn(
        "url", F.concat("root_url", F.lit("/buildings/?Building_page="), F.col("page_num").cast("string"))
    )
    return with_url.join(ok_urls.withColumn("fetched", F.lit(True)), "url", "left").select(
        "region", "page_num", "depth", F.coalesce("fetched", F.lit(False)).alias("fetched")
    )


def listed_detail_links(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Flat links and complex cards as one list: kind, region, page_num, pos, url."""
    flats = L.extract_flat_links(fetched, regions).select(
        F.lit("flat").alias("kind"), "region", "page_num", "pos", "url"
    )
    cards = L.extract_complex_cards(fetched, regions).select(
        F.lit("complex").alias("kind"), "region", "page_num", "pos", "url"
    )
    return flats.unionByName(cards)


def latest_keys(fetched: DataFrame) -> DataFrame:
    """Each URL's latest successful fetch id and time, without the body."""
    ok = P.successful(fetched.select("url", "page_id", "fetched_at", "http_status", "html"))
    return (
        ok.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
        .select("url", F.col("k.page_id").alias("page_id"), F.col("k.fetched_at").alias("fetched_at"))
    )


def attach(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    links = listed_detail_links(fetched, regions)
    return links.join(latest_keys(fetched), "url", "left").select(
        "kind",
        "region",
        "page_num",
        "pos",
        "url",
        "page_id",
        "fetched_at",
        F.col("page_id").isNotNull().alias("has_page"),
    )


def attach_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed flat link and complex card with its current detail page id."""
    return attach(*_inputs(spark, base_dir))


def missing_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed detail URLs without a usable page, with how their fetches failed."""
    fetched, regions = _inputs(spark, base_dir)
    links = listed_detail_links(fetched, regions)
    listed = links.groupBy("url").agg(
        F.min("kind").alias("kind"), F.min("region").alias("region"), F.count("*").alias("times_listed")
    )
    attempts = (
        fetched.select(
            "url",
            "page_id",
            "fetched_at",
            "http_status",
            ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
        )
        .join(listed.select("url"), "url", "left_semi")
        .groupBy("url")
        .agg(
            F.count_distinct("page_id").alias("attempts"),
            F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"),
            F.max(F.col("ok").cast("int")).alias("any_ok"),
        )
    )
    return (
        listed.join(attempts, "url", "left")
        .where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
        .select(
            "url",
            "kind",
            "region",
            "times_listed",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last.http_status").alias("last_status"),
        )
    )


DETAIL_FLAG_SELECTORS = {
    "info": Selector(tag="div", id="info-about"),
    "bottom": Selector(tag="div", id="bottom-text"),
    "block": Selector(tag="div", id="parameters-block"),
}


def detail_flags(fetched: DataFrame) -> DataFrame:
    """Which required blocks each current detail page has."""
    pages = P.latest_pages(
        fetched, F.col("url").contains(FLAT_MARKER) | F.col("url").contains(COMPLEX_MARKER)
    )
    el = select_elements(pages.select("url", "html"), DETAIL_FLAG_SELECTORS)
    nodes = F.col("nodes")
    return el.select(
        "url",
        (F.size(N.select(nodes, "info")) > 0).alias("has_info"),
        (F.size(N.select(nodes, "bottom")) > 0).alias("has_bottom"),
        (F.size(N.select(nodes, "block")) > 0).alias("has_block"),
    )


def errors_column(kind, has_page, has_info, has_bottom, has_block):
    """Missing required parts, in order: the page, then the flat blocks or
    the complex parameters block."""
    flat = kind == "flat"
    return F.array_compact(
        F.array(
            F.when(~has_page, F.lit("page")),
            F.when(has_page & flat & ~F.coalesce(has_info, F.lit(False)), F.lit("info-about")),
            F.when(has_page & flat & ~F.coalesce(has_bottom, F.lit(False)), F.lit("bottom-text")),
            F.when(has_page & ~flat & ~F.coalesce(has_block, F.lit(False)), F.lit("parameters-block")),
        )
    )


def record_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required parts each listed record's detail page lacks."""
    fetched, regions = _inputs(spark, base_dir)
    rows = attach(fetched, regions).join(detail_flags(fetched), "url", "left")
    return rows.select(
        "kind",
        "region",
        "page_num",
        "pos",
        errors_column(
            F.col("kind"), F.col("has_page"), F.col("has_info"), F.col("has_bottom"), F.col("has_block")
        ).alias("errors"),
    )


def crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and kind: planned pages, fetched listing pages, links and
    how many of the linked detail pages were fetched."""
    fetched, regions = _inputs(spark, base_dir)
    ok_urls = P.successful(fetched.select("url", "http_status", "html")).select("url").distinct()
    plans = L.plan_flats_pages(fetched, regions).withColumn("kind", F.lit("flats")).unionByName(
        L.plan_complexes_pages(fetched, regions).withColumn("kind", F.lit("complexes"))
    )
    planned = (
        plans.join(ok_urls.withColumn("ok", F.lit(1)), "url", "left")
        .groupBy("region", "kind")
        .agg(F.count("*").alias("planned"), F.count("ok").alias("listed_fetched"))
    )
    links = (
        listed_detail_links(fetched, regions)
        .join(ok_urls.withColumn("ok", F.lit(1)), "url", "left")
        .select("region", F.when(F.col("kind") == "flat", "flats").otherwise("complexes").alias("kind"), "ok")
        .groupBy("region", "kind")
        .agg(F.count("*").alias("links"), F.count("ok").alias("details_ok"))
    )
    grid = regions.select("region", F.lit("flats").alias("kind")).unionByName(
        regions.where(F.col("lists_complexes")).select("region", F.lit("complexes").alias("kind"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        grid.join(planned, ["region", "kind"], "left")
        .join(links, ["region", "kind"], "left")
        .select(
            "region",
            "kind",
            F.coalesce("planned", zero).alias("planned"),
            F.coalesce("listed_fetched", zero).alias("listed_fetched"),
            F.coalesce("links", zero).alias("links"),
            F.coalesce("details_ok", zero).alias("details_ok"),
            (F.coalesce("links", zero) - F.coalesce("details_ok", zero)).alias("details_missing"),
        )
    )


GENERIC_SELECTORS = {
    "a": Selector(tag="a"),
    "h1": Selector(tag="h1"),
    "label": Selector(tag="div", cls="name"),
    "value": Selector(tag="div", cls="value"),
    "count": Selector(tag="span", cls="count"),
    "pager": Selector(tag="div", cls="page"),
}


def select_elements_job(spark: SparkSession, base_dir: str, selectors: dict | None = None) -> DataFrame:
    """Matched elements of every current page, one row per element, in
    document order with nesting range, attributes and texts."""
    pages = P.latest_pages(S.fetched_pages(spark, base_dir))
    el = select_elements(pages.select("url", "page_id", "html"), selectors or GENERIC_SELECTORS)
    return el.select("url", "page_id", F.explode("nodes").alias("n")).select(
        "url",
        "page_id",
        F.col("n.sel").alias("selector"),
        F.col("n.node_id").alias("node_id"),
        F.col("n.end_id").alias("end_id"),
        F.col("n.tag").alias("tag"),
        F.col("n.attrs").alias("attrs"),
        F.col("n.texts").alias("texts"),
    )


def extract_text_job(spark: SparkSession, base_dir: str, selectors: dict | None = None) -> DataFrame:
    """Full text and stripped non-blank text nodes of the selected elements of
    every current page, one row per element."""
    pages = P.latest_pages(S.fetched_pages(spark, base_dir))
    el = select_elements(pages.select("url", "page_id", "html"), selectors or GENERIC_SELECTORS)
    n = F.col("n")
    return el.select("url", F.explode("nodes").alias("n")).select(
        "url",
        n["sel"].alias("selector"),
        n["node_id"].alias("node_id"),
        N.text(n).alias("text"),
        N.strings(n).alias("strings"),
    )


# Reference SQL (DuckDB, tables as views under their names). These restate
# the jobs above without an HTML parser, using the regular markup of the
# listing pages, and serve as independent checks in the tests.

_LATEST_OK_CTE = """
ok AS (
    SELECT DISTINCT page_id, url, fetched_at, html FROM fetched_pages
    WHERE http_status = 200 AND html IS NOT NULL
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM ok
    ) WHERE rn = 1
)"""

_TAGGED_CTE = """
tagged AS (
    SELECT l.*, r.region, r.root_url, substr(l.url, length(r.root_url) + 1) AS rest
    FROM latest l JOIN site_regions r ON starts_with(l.url, r.root_url || '/')
)"""

LATEST_FETCH_PER_URL_SQL = f"""
WITH {_LATEST_OK_CTE},
fetches AS (SELECT url, count(DISTINCT page_id) AS fetches FROM fetched_pages GROUP BY url)
SELECT l.url, l.page_id, l.fetched_at, l.html, f.fetches
FROM latest l JOIN fetches f USING (url)
"""

PAGE_REGIONS_SQL = """
WITH u AS (SELECT DISTINCT url FROM fetched_pages),
t AS (
    SELECT u.url, r.region, substr(u.url, length(r.root_url) + 1) AS rest
    FROM u LEFT JOIN site_regions r ON starts_with(u.url, r.root_url || '/')
)
SELECT url, region,
    CASE WHEN region IS NULL THEN 'other'
         WHEN rest = '/new-flats/' THEN 'count'
         WHEN regexp_full_match(rest, '/new-flats/\\?page=[0-9]+') THEN 'flat_listing'
         WHEN regexp_full_match(rest, '/buildings/\\?Building_page=[0-9]+') THEN 'complex_listing'
         WHEN starts_with(rest, '/flats/') THEN 'flat'
         WHEN starts_with(rest, '/zhk/') THEN 'complex'
         ELSE 'other' END AS kind,
    CASE WHEN region IS NOT NULL AND (regexp_full_match(rest, '/new-flats/\\?page=[0-9]+')
                                      OR regexp_full_match(rest, '/buildings/\\?Building_page=[0-9]+'))
         THEN CAST(regexp_extract(rest, '=([0-9]+)$', 1) AS BIGINT) END AS page_num
FROM t
"""

FETCH_FAILURES_BY_REGION_SQL = """
WITH f AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status, (http_status = 200 AND html IS NOT NULL) AS ok
    FROM fetched_pages
),
t AS (
    SELECT f.*, r.region, substr(f.url, length(r.root_url) + 1) AS rest
    FROM f LEFT JOIN site_regions r ON starts_with(f.url, r.root_url || '/')
),
k AS (
    SELECT *,
        CASE WHEN region IS NULL THEN 'other'
             WHEN rest = '/new-flats/' THEN 'count'
             WHEN regexp_full_match(rest, '/new-flats/\\?page=[0-9]+') THEN 'flat_listing'
             WHEN regexp_full_match(rest, '/buildings/\\?Building_page=[0-9]+') THEN 'complex_listing'
             WHEN starts_with(rest, '/flats/') THEN 'flat'
             WHEN starts_with(rest, '/zhk/') THEN 'complex'
             ELSE 'other' END AS kind,
        CAST(timezone('UTC', fetched_at) AS DATE) AS day
    FROM t
)
SELECT region, kind, day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS ok,
    count(*) - count(*) FILTER (WHERE ok) AS failed,
    coalesce(list_sort(list_distinct(list(http_status) FILTER (WHERE http_status <> 200))), []) AS statuses
FROM k GROUP BY region, kind, day
"""

EXTRACT_FLAT_LINKS_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE},
pages AS (
    SELECT region, root_url, CAST(regexp_extract(rest, '=([0-9]+)$', 1) AS BIGINT) AS page_num,
        regexp_extract_all(html, '<a class="title bind-click" href="([^"]*)"', 1) AS hrefs
    FROM tagged WHERE regexp_full_match(rest, '/new-flats/\\?page=[0-9]+')
)
SELECT region, page_num, CAST(pos AS INTEGER) AS pos, href, root_url || href AS url FROM (
    SELECT region, root_url, page_num, unnest(hrefs) AS href, generate_subscripts(hrefs, 1) - 1 AS pos FROM pages
)
"""

FLATS_PAGE_COUNT_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE},
c AS (
    SELECT region, regexp_extract_all(html, '<span class="count">([^<]*)</span>', 1) AS counts
    FROM tagged WHERE rest = '/new-flats/'
)
SELECT region, total, CAST(floor(total / 60) AS BIGINT) + 1 AS last_page FROM (
    SELECT region, TRY_CAST(regexp_replace(counts[2], '[ ' || chr(160) || ']', '', 'g') AS BIGINT) AS total FROM c
)
"""

COMPLEXES_PAGE_COUNT_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE},
p AS (
    SELECT region, TRY_CAST(regexp_extract_all(html, '<div class="page">([^<]*)</div>', 1)[-1] AS BIGINT) AS v
    FROM tagged WHERE regexp_full_match(rest, '/buildings/\\?Building_page=[0-9]+')
)
SELECT region, max(v) AS last_page, count(*) AS pages_seen FROM p WHERE v IS NOT NULL GROUP BY region
"""

PLAN_FLATS_PAGES_SQL = f"""
WITH counts AS ({FLATS_PAGE_COUNT_SQL})
SELECT c.region, n AS page_num, r.root_url || '/new-flats/?page=' || CAST(n AS VARCHAR) AS url
FROM counts c JOIN site_regions r USING (region), range(0, c.last_page + 1) t(n)
WHERE c.last_page IS NOT NULL
"""

PLAN_COMPLEXES_PAGES_SQL = f"""
WITH counts AS ({COMPLEXES_PAGE_COUNT_SQL})
SELECT c.region, n AS page_num, r.root_url || '/buildings/?Building_page=' || CAST(n AS VARCHAR) AS url
FROM counts c JOIN site_regions r USING (region), range(1, c.last_page + 1) t(n)
"""

DEDUPE_FLAT_LINKS_SQL = f"""
WITH links AS ({EXTRACT_FLAT_LINKS_SQL})
SELECT url, arg_min(region, (page_num, pos)) AS region, min(page_num) AS first_page,
    arg_min(pos, (page_num, pos)) AS first_pos, count(*) AS times_listed, count(DISTINCT page_num) AS pages
FROM links GROUP BY url
"""

# Cards of the complexes listing pages: the text of each card up to the next
# card (or the pager), its first title block and the title link, if any.
_CARDS_CTE = r"""
card_parts AS (
    SELECT region, root_url, CAST(regexp_extract(rest, '=([0-9]+)$', 1) AS BIGINT) AS page_num,
        string_split(html, '<div class="nwb-list-item">') AS parts
    FROM tagged WHERE regexp_full_match(rest, '/buildings/\?Building_page=[0-9]+')
),
card_rows AS (
    SELECT region, root_url, page_num, unnest(parts[2:]) AS card, generate_subscripts(parts[2:], 1) AS idx
    FROM card_parts
),
card_titles AS (
    SELECT region, root_url, page_num, idx, split_part(card, '<div class="pager">', 1) AS body,
        regexp_extract(card, '<div class="nwb-list-item__title">(.*?)</div>', 1, 's') AS title
    FROM card_rows
),
cards AS (
    SELECT region, root_url, page_num,
        CAST(row_number() OVER (PARTITION BY region, page_num ORDER BY idx) - 1 AS INTEGER) AS pos,
        regexp_extract(title, '<a href="([^"]*)">', 1) AS href,
        regexp_extract(title, '<a href="[^"]*">(.*?)</a>', 1, 's') AS raw,
        CASE WHEN contains(body, 'class="badge badge-white-list button spl"') THEN 'W' ELSE '' END AS white,
        CASE WHEN contains(body, 'class="badge badge-black-list button spl"') THEN 'B' ELSE '' END AS black
    FROM card_titles WHERE contains(title, '<a ')
),
stripped AS (
    SELECT *, regexp_replace(raw, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS name,
        regexp_replace(href, '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g') AS link
    FROM cards
)"""

EXTRACT_COMPLEX_CARDS_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE}, {_CARDS_CTE}
SELECT region, page_num, pos, name, link, root_url || link AS url FROM stripped
"""

FLAG_COMPLEX_BADGES_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE}, {_CARDS_CTE}
SELECT region, page_num, pos, white, black FROM stripped
"""

NORMALIZE_WHITESPACE_SQL = f"""
WITH {_LATEST_OK_CTE}, {_TAGGED_CTE}, {_CARDS_CTE}
SELECT region, page_num, pos, raw,
    trim(regexp_replace(raw, '[\\n\\t\\r' || chr(160) || ']+', ' ', 'g'), ' ') AS clean
FROM stripped
"""

ATTACH_DETAIL_PAGES_SQL = f"""
WITH links AS (
    SELECT 'flat' AS kind, region, page_num, pos, url FROM ({EXTRACT_FLAT_LINKS_SQL})
    UNION ALL
    SELECT 'complex', region, page_num, pos, url FROM ({EXTRACT_COMPLEX_CARDS_SQL})
),
{_LATEST_OK_CTE}
SELECT k.kind, k.region, k.page_num, k.pos, k.url, l.page_id, l.fetched_at, l.page_id IS NOT NULL AS has_page
FROM links k LEFT JOIN latest l USING (url)
"""

MISSING_DETAIL_PAGES_SQL = f"""
WITH links AS (
    SELECT 'flat' AS kind, region, url FROM ({EXTRACT_FLAT_LINKS_SQL})
    UNION ALL
    SELECT 'complex', region, url FROM ({EXTRACT_COMPLEX_CARDS_SQL})
),
listed AS (SELECT url, min(kind) AS kind, min(region) AS region, count(*) AS times_listed FROM links GROUP BY url),
f AS (SELECT DISTINCT page_id, url, fetched_at, http_status, html FROM fetched_pages),
attempts AS (
    SELECT url, count(DISTINCT page_id) AS attempts,
        arg_max(http_status, (fetched_at, page_id)) AS last_status,
        bool_or(http_status = 200 AND html IS NOT NULL) AS any_ok
    FROM f GROUP BY url
)
SELECT l.url, l.kind, l.region, l.times_listed, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM listed l LEFT JOIN attempts a USING (url)
WHERE NOT coalesce(a.any_ok, false)
"""

RECORD_ERRORS_SQL = f"""
WITH att AS ({ATTACH_DETAIL_PAGES_SQL}),
{_LATEST_OK_CTE}
SELECT a.kind, a.region, a.page_num, a.pos,
    list_filter([
        CASE WHEN NOT a.has_page THEN 'page' END,
        CASE WHEN a.has_page AND a.kind = 'flat' AND NOT contains(l.html, '<div id="info-about"') THEN 'info-about' END,
        CASE WHEN a.has_page AND a.kind = 'flat' AND NOT contains(l.html, '<div id="bottom-text"') THEN 'bottom-text' END,
        CASE WHEN a.has_page AND a.kind = 'complex' AND NOT contains(l.html, '<div id="parameters-block"')
             THEN 'parameters-block' END
    ], lambda x: x IS NOT NULL) AS errors
FROM att a LEFT JOIN latest l USING (url)
"""

CRAWL_COVERAGE_SQL = f"""
WITH plans AS (
    SELECT region, 'flats' AS kind, url FROM ({PLAN_FLATS_PAGES_SQL})
    UNION ALL
    SELECT region, 'complexes', url FROM ({PLAN_COMPLEXES_PAGES_SQL})
),
links AS (
    SELECT region, 'flats' AS kind, url FROM ({EXTRACT_FLAT_LINKS_SQL})
    UNION ALL
    SELECT region, 'complexes', url FROM ({EXTRACT_COMPLEX_CARDS_SQL})
),
good AS (SELECT DISTINCT url FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL),
planned AS (
    SELECT p.region, p.kind, count(*) AS planned, count(g.url) AS listed_fetched
    FROM plans p LEFT JOIN good g USING (url) GROUP BY p.region, p.kind
),
linked AS (
    SELECT k.region, k.kind, count(*) AS links, count(g.url) AS details_ok
    FROM links k LEFT JOIN good g USING (url) GROUP BY k.region, k.kind
),
grid AS (
    SELECT region, 'flats' AS kind FROM site_regions
    UNION ALL
    SELECT region, 'complexes' FROM site_regions WHERE lists_complexes
)
SELECT g.region, g.kind, coalesce(p.planned, 0) AS planned, coalesce(p.listed_fetched, 0) AS listed_fetched,
    coalesce(l.links, 0) AS links, coalesce(l.details_ok, 0) AS details_ok,
    coalesce(l.links, 0) - coalesce(l.details_ok, 0) AS details_missing
FROM grid g LEFT JOIN planned p USING (region, kind) LEFT JOIN linked l USING (region, kind)
"""

DISCOVER_COMPLEX_LISTING_PAGES_SQL = f"""
WITH RECURSIVE edges AS (
    WITH {_LATEST_OK_CTE}, {_TAGGED_CTE}
    SELECT DISTINCT region, CAST(regexp_extract(rest, '=([0-9]+)$', 1) AS BIGINT) AS src,
        TRY_CAST(unnest(regexp_extract_all(html, '<div class="page">([^<]*)</div>', 1)) AS BIGINT) AS dst
    FROM tagged WHERE regexp_full_match(rest, '/buildings/\\?Building_page=[0-9]+')
),
reach(region, page_num, depth) AS (
    SELECT region, CAST(1 AS BIGINT), 0 FROM site_regions WHERE lists_complexes
    UNION
    SELECT r.region, e.dst, r.depth + 1 FROM reach r JOIN edges e ON e.region = r.region AND e.src = r.page_num
    WHERE e.dst IS NOT NULL AND r.depth < 1000
),
best AS (SELECT region, page_num, CAST(min(depth) AS INTEGER) AS depth FROM reach GROUP BY region, page_num),
good AS (SELECT DISTINCT url FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL)
SELECT b.region, b.page_num, b.depth, g.url IS NOT NULL AS fetched
FROM best b JOIN site_regions s USING (region)
LEFT JOIN good g ON g.url = s.root_url || '/buildings/?Building_page=' || CAST(b.page_num AS VARCHAR)
"""
