"""Listing-page jobs: flat links, complex cards and badges, page counts,
page plans and pager discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.functions.text import normalize_ws, ustrip
from estatelens.operators.elements import select_elements
from estatelens.operators.pages import latest_pages, listing_pages, with_region

FLATS_PAGE_SIZE = 60

FLAT_LINK = Selector(tag="a", cls="title bind-click")
CARD_SELECTORS = {
    "card": Selector(tag="div", cls="nwb-list-item"),
    "title": Selector(tag="div", cls="nwb-list-item__title"),
    "a": Selector(tag="a"),
    "white": Selector(tag="span", cls="badge badge-white-list button spl"),
    "black": Selector(tag="span", cls="badge badge-black-list button spl"),
    "pager": Selector(tag="div", cls="page"),
}


def flat_listing_pages(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    return listing_pages(fetched, regions, "flat_listing", "/new-flats/?page=")


def complex_listing_pages(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    return listing_pages(fetched, regions, "complex_listing", "/buildings/?Building_page=")


def extract_flat_links(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per ``a`` whose class is exactly ``title bind-click`` on each
    current flats listing page, in page order, with ``pos`` its 0-based
    position. ``url`` is root URL + href by plain concatenation; repeats are
    kept."""
    pages = flat_listing_pages(fetched, regions).select("region", "root_url", "page_num", "html")
    el = select_elements(pages, {"link": FLAT_LINK})
    return (
        el.select("region", "root_url", "page_num", F.posexplode(N.select(F.col("nodes"), "link")))
        .select(
            "region",
            "page_num",
            F.col("pos").cast("int").alias("pos"),
            N.attr(F.col("col"), "href").alias("href"),
            F.concat("root_url", N.attr(F.col("col"), "href")).alias("url"),
        )
    )


def _card_structs(nodes):
    """Per card: its title link and badge flags; cards without a title link
    are dropped, flags stay with their own card."""
    cards = F.transform(
        N.select(nodes, "card"),
        lambda c: F.struct(
            N.first_of(nodes, "title", c).alias("title"),
            F.when(F.size(N.inside(nodes, "white", c)) > 0, "W").otherwise("").alias("white"),
            F.when(F.size(N.inside(nodes, "black", c)) > 0, "B").otherwise("").alias("black"),
        ),
    )
    return cards


def _card_links(cards):
    with_link = F.transform(
        cards,
        lambda c: F.struct(
            N.first_of(F.col("nodes"), "a", c["title"]).alias("a"), c["white"].alias("white"), c["black"].alias("black")
        ),
    )
    return F.filter(with_link, lambda c: c["a"].isNotNull())


def complex_cards(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Complex cards with a title link, with badge flags and the raw title
    text. Columns: region, page_num, pos, raw, name, link, url, white, black."""
    pages = complex_listing_pages(fetched, regions).select("region", "root_url", "page_num", "html")
    el = select_elements(pages, CARD_SELECTORS)
    card = F.col("col")
    link = ustrip(N.attr(card["a"], "href"))
    el = el.select("region", "root_url", "page_num", "nodes", _card_structs(F.col("nodes")).alias("cards"))
    return el.select("region", "root_url", "page_num", F.posexplode(_card_links(F.col("cards")))).select(
        "region",
        "page_num",
        F.col("pos").cast("int").alias("pos"),
        N.text(card["a"]).alias("raw"),
        ustrip(N.text(card["a"])).alias("name"),
        link.alias("link"),
        F.concat("root_url", link).alias("url"),
        card["white"].alias("white"),
        card["black"].alias("black"),
    )


def extract_complex_cards(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    return complex_cards(fetched, regions).select("region", "page_num", "pos", "name", "link", "url")


def flag_complex_badges(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    return complex_cards(fetched, regions).select("region", "page_num", "pos", "white", "black")


def normalize_card_names(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    return complex_cards(fetched, regions).select(
        "region", "page_num", "pos", "raw", normalize_ws(F.col("raw")).alias("clean")
    )


def flats_page_count(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region with a current count page: the advertised total (second
    ``span.count``, spaces removed) and ``last_page = total div 60 + 1``."""
    pages = latest_pages(fetched, F.col("url").endswith("/new-flats/"))
    pages = with_region(pages, regions).where(
        F.col("url") == F.concat("root_url", F.lit("/new-flats/"))
    )
    el = select_elements(pages.select("region", "html"), {"count": Selector(tag="span", cls="count")})
    second = F.try_element_at(N.select(F.col("nodes"), "count"), F.lit(2))
    total = F.regexp_replace(N.text(second), "[ \u00a0]", "").try_cast("bigint")
    return el.select("region", total.alias("total")).select(
        "region",
        "total",
        (F.expr(f"floor(total / {FLATS_PAGE_SIZE})").cast("bigint") + 1).alias("last_page"),
    )


def pager_values(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Per current complexes listing page: all integer pager values and the
    value of the last ``div.page``. Columns: region, root_url, page_num,
    pager (array<bigint>), last_value."""
    pages = complex_listing_pages(fetched, regions).select("region", "root_url", "page_num", "html")
    el = select_elements(pages, {"pager": CARD_SELECTORS["pager"]})
    values = F.transform(N.select(F.col("nodes"), "pager"), lambda n: N.text(n).try_cast("bigint"))
    return el.select(
        "region",
        "root_url",
        "page_num",
        F.filter(values, lambda v: v.isNotNull()).alias("pager"),
        N.last(values).alias("last_value"),
    )


def complexes_page_count(fetched: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region: the largest last-pager value over its listing pages and
    the number of listing pages that show one."""
    return (
        pager_values(fetched, regions)
        .where(F.col("last_value").isNotNull())
        .groupBy("region")
        .agg(F.max("last_value").alias("last_page"), F.count("*").alias("pages_seen"))
    )


def _plan(counts: DataFrame, regions: DataFrame, first_page: int, limit: int, path: str) -> DataFrame:
    upper = F.col("last_page")
    if limit > 0:
        upper = F.least(upper, F.lit(limit).cast("bigint"))
    r = regions.select("region", "root_url")
    planned = (
        counts.where(F.col("last_page").isNotNull())
        .join(r, "region")
        .withColumn("upper", upper)
        .where(F.col("upper") >= first_page)
        .select(
            "region",
            "root_url",
            F.explode(F.sequence(F.lit(first_page).cast("bigint"), F.col("upper"))).alias("page_num"),
        )
    )
    return planned.select(
        "region",
        "page_num",
        F.concat("root_url", F.lit(path), F.col("page_num").cast("string")).alias("url"),
    )


def plan_flats_pages(fetched: DataFrame, regions: DataFrame, limit: int = 0) -> DataFrame:
    """Flats listing pages 0..last_page per region, capped at ``limit`` when
    positive (so a limit L plans L + 1 pages)."""
    return _plan(flats_page_count(fetched, regions), regions, 0, limit, "/new-flats/?page=")


def plan_complexes_pages(fetched: DataFrame, regions: DataFrame, limit: int = 0) -> DataFrame:
    """Complexes listing pages 1..last_page per region, capped at ``limit``."""
    return _plan(
        complexes_page_count(fetched, regions), regions, 1, limit, "/buildings/?Building_page="
    )
