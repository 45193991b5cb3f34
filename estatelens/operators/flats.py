"""Flat detail-page extraction.

A flat page carries a labelled block ``div#info-about`` (``div.name`` /
``div.value`` pairs), a description ``div#bottom-text`` and an optional house
block ``div.card-info.gkh_house_info`` (``div.field_header`` /
``div.field_value`` pairs). Each page is tokenised once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.functions.stages import apply_stages, cached_stages
from estatelens.functions.text import ustrip
from estatelens.operators.elements import select_elements, spread_for_python
from estatelens.operators.pages import latest_pages, successful

FLAT_MARKER = "/flats/"
DESCRIPTION_KEY = "desc_Описание квартиры"
MAIN_PREFIX = "main_"
HOUSE_PREFIX = "sub_"

FLAT_SELECTORS = {
    "info": Selector(tag="div", id="info-about"),
    "name": Selector(tag="div", cls="name"),
    "value": Selector(tag="div", cls="value"),
    "bottom": Selector(tag="div", id="bottom-text"),
    "house": Selector(tag="div", cls="card-info gkh_house_info"),
    "header": Selector(tag="div", cls="field_header"),
    "field": Selector(tag="div", cls="field_value"),
    "a": Selector(tag="a"),
}
PRICE_SELECTORS = {k: FLAT_SELECTORS[k] for k in ("info", "name", "value")}


def last_wins_map(entries: Column) -> Column:
    """``map_from_entries`` where a repeated key keeps its last value."""
    return F.map_from_entries(N.last_wins(entries, "key"))


def main_pairs(nodes: Column, info: Column) -> Column:
    labels = F.transform(N.inside(nodes, "name", info), N.text)
    values = N.inside(nodes, "value", info)
    return N.pair_by_position(labels, values)


def main_map(pairs: Column) -> Column:
    """Main field map from the block's pairs: ``main_`` + label -> the value's
    stripped non-blank text nodes. NULL when the block is missing."""
    entries = F.transform(
        pairs,
        lambda e: F.struct(
            F.concat(F.lit(MAIN_PREFIX), e["label"]).alias("key"), N.strings(e["value"]).alias("value")
        ),
    )
    return F.map_from_entries(entries)


def flat_pages(fetched: DataFrame, selectors: dict | None = None) -> DataFrame:
    """Current flat pages (URLs containing ``/flats/``), tokenised."""
    pages = latest_pages(fetched, F.col("url").contains(FLAT_MARKER))
    return select_elements(pages.select("url", "page_id", "fetched_at", "html"), selectors or FLAT_SELECTORS)


def flat_details(fetched: DataFrame) -> DataFrame:
    """One row per current flat page.

    Columns: url, page_id, fetched_at, has_info, main (map<string,
    array<string>>), has_bottom, description (array<string>), has_house,
    house (array<struct<label, value>>), complex_link.
    """
    return apply_stages(flat_pages(fetched), _flat_stages())


@cached_stages
def _flat_stages() -> list:
    """Select stages of :func:`flat_details`."""
    stages: list = []
    nodes = F.col("nodes")
    col = F.col
    stages.append([
        "url",
        "page_id",
        "fetched_at",
        "nodes",
        N.first_of(nodes, "info").alias("info"),
        N.first_of(nodes, "bottom").alias("bottom"),
        N.first_of(nodes, "house").alias("house_div"),
    ])
    stages.append([
        "*",
        main_pairs(nodes, col("info")).alias("pairs"),
        N.pair_by_position(
            F.transform(N.inside(nodes, "header", col("house_div")), N.text), N.inside(nodes, "field", col("house_div"))
        ).alias("house_pairs"),
    ])
    stages.append([
        "*",
        N.first(F.filter(col("pairs"), lambda e: e["label"] == F.lit("Комплекс")))["value"].alias("complex_value"),
    ])
    stages.append([
        "url",
        "page_id",
        "fetched_at",
        col("info").isNotNull().alias("has_info"),
        main_map(col("pairs")).alias("main"),
        col("bottom").isNotNull().alias("has_bottom"),
        N.strings(col("bottom")).alias("description"),
        col("house_div").isNotNull().alias("has_house"),
        F.transform(
            col("house_pairs"),
            lambda e: F.struct(
                F.concat(F.lit(HOUSE_PREFIX), e["label"]).alias("label"),
                ustrip(N.text(e["value"])).alias("value"),
            ),
        ).alias("house"),
        N.attr(N.first_of(nodes, "a", col("complex_value")), "href").alias("complex_link"),
    ])
    return stages


def merged_entries(main: Column, description: Column, house: Column) -> Column:
    """Record entries in merge order: main fields, then the description list,
    then each house pair as a one-item list. Pass the staged result to
    :func:`last_wins_map` so a later group wins on a key clash."""
    main_entries = F.coalesce(
        F.map_entries(main),
        F.array().cast("array<struct<key:string,value:array<string>>>"),
    )
    desc_entries = F.when(
        description.isNotNull(),
        F.array(F.struct(F.lit(DESCRIPTION_KEY).alias("key"), description.alias("value"))),
    ).otherwise(F.array().cast("array<struct<key:string,value:array<string>>>"))
    house_entries = F.coalesce(
        F.transform(house, lambda e: F.struct(e["label"].alias("key"), F.array(e["value"]).alias("value"))),
        F.array().cast("array<struct<key:string,value:array<string>>>"),
    )
    return F.concat(main_entries, desc_entries, house_entries)


def with_merged_fields(details: DataFrame, out: str = "fields") -> DataFrame:
    """Add the merged record map of :func:`flat_details` rows as ``out``."""
    staged = details.withColumn(
        "_entries", merged_entries(F.col("main"), F.col("description"), F.col("house"))
    )
    return staged.withColumn(out, last_wins_map(F.col("_entries"))).drop("_entries")


def flat_fetch_prices(fetched: DataFrame) -> DataFrame:
    """Every successful flat fetch (exact copies once) with its price text.

    Columns: url, page_id, fetched_at, price_text (items of the ``Цена``
    value joined by a line feed; NULL when the block or label is missing).
    Copies are removed after extraction, so page bodies are never shuffled.
    """
    ok = successful(fetched.select("url", "page_id", "fetched_at", "http_status", "html")).where(
        F.col("url").contains(FLAT_MARKER)
    )
    el = select_elements(spread_for_python(ok.select("url", "page_id", "fetched_at", "html")), PRICE_SELECTORS)
    staged = el.select("url", "page_id", "fetched_at", "nodes", N.first_of(F.col("nodes"), "info").alias("info"))
    main = main_map(main_pairs(F.col("nodes"), F.col("info")))
    return (
        staged.select("url", "page_id", "fetched_at", F.array_join(main["main_Цена"], "\n").alias("price_text"))
        .dropDuplicates(["url", "page_id"])
    )
