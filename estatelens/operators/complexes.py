"""Complex detail-page extraction.

Each current complex page is tokenised once with :data:`COMPLEX_SELECTORS`.
The labelled block ``div#parameters-block`` pairs ``div.name`` with
``div.value`` by position; the value element of each of the eleven known
labels is then handed to its extractor. All extractors are native column
expressions over the node array, so one page costs one Python pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import nodes as N
from estatelens.functions.html import Selector
from estatelens.functions.stages import apply_stages, cached_stages
from estatelens.functions.text import normalize_ws, ustrip
from estatelens.operators.elements import select_elements
from estatelens.operators.pages import latest_pages

COMPLEX_MARKER = "/zhk/"

# The eleven labels whose values the complexes table keeps, as printed on pages.
EXPERT = "Экспертный рейтинг"
PEOPLE = "Народный рейтинг"
BUILDER = "Застройщик"
ADDRESS = "Адрес"
METRO = "Метро"
SALES = "Статус продаж"
APARTMENTS = "Квартиры"
FLOORS = "Этажей"
CEILING = "Высота потолков"
PROJECT = "Тип проекта"
PARKING = "Парковка"
KNOWN_LABELS = [
    EXPERT, PEOPLE, BUILDER, ADDRESS, METRO, SALES, APARTMENTS, FLOORS, CEILING, PROJECT, PARKING
]
# Star-widget criteria, by the exact class of their div.
CRITERIA = ["criterion location", "criterion project", "criterion risks"]

COMPLEX_SELECTORS = {
    "block": Selector(tag="div", id="parameters-block"),
    "name": Selector(tag="div", cls="name"),
    "value": Selector(tag="div", cls="value"),
    "popup": Selector(tag="a", attr="data-popup-text"),
    "crit0": Selector(tag="div", cls=CRITERIA[0]),
    "crit1": Selector(tag="div", cls=CRITERIA[1]),
    "crit2": Selector(tag="div", cls=CRITERIA[2]),
    "crit_label": Selector(tag="div", cls="criterion_label"),
    "star": Selector(tag="div", cls_search="star .*"),
    "on": Selector(tag="div", cls="on"),
    "off": Selector(tag="div", cls="off"),
    "aggregate": Selector(tag="div", cls="aggregate"),
    "count": Selector(tag="div", cls="count"),
    "link": Selector(tag="a", cls="link"),
    "builder_rating": Selector(tag="span", cls_prefix="builder-rating"),
    "p": Selector(tag="p"),
    "gps": Selector(tag="a", cls_prefix="gps"),
    "blank": Selector(tag="a", attr="target", attr_value="_blank"),
    "spl": Selector(tag="span", cls="spl"),
    "deadline": Selector(tag="div", cls="card-info deadline"),
    "title": Selector(tag="div", cls="title"),
    "span": Selector(tag="span"),
    "description": Selector(tag="div", cls="card-info description"),
    "h1": Selector(tag="h1"),
}


def complex_pages(fetched: DataFrame) -> DataFrame:
    """Current complex pages (URLs containing ``/zhk/``), tokenised."""
    pages = latest_pages(fetched, F.col("url").contains(COMPLEX_MARKER))
    return select_elements(pages.select("url", "page_id", "fetched_at", "html"), COMPLEX_SELECTORS)


def _stars(nodes: Column, widget: Column) -> Column:
    """Star counts inside one widget: ``on``, ``off`` and ``max`` (all stars).
    ``widget`` is referenced once."""
    return N.let(
        widget,
        lambda w: F.struct(
            N.count_inside(nodes, "on", w).cast("bigint").alias("on"),
            N.count_inside(nodes, "off", w).cast("bigint").alias("off"),
            N.count_inside(nodes, "star", w).cast("bigint").alias("max"),
        ),
    )


def _score(s: Column) -> Column:
    """Star rule: on if on + off = stars, else on - 0.5 (unclamped)."""
    return N.let(
        s,
        lambda x: F.when(x["on"] + x["off"] == x["max"], x["on"].cast("double")).otherwise(
            x["on"].cast("double") - 0.5
        ),
    )


def _expert_parts(nodes: Column, v: Column) -> Column:
    """Each ``data-popup-text`` lower-cased and split on the em dash, pieces normalised."""
    return F.transform(
        N.inside(nodes, "popup", v),
        lambda a: F.transform(F.split(F.lower(N.attr(a, "data-popup-text")), "—", -1), normalize_ws),
    )


def _expert(parts: Column) -> Column:
    """Map of criterion to rating text; NULL if any entry does not split into
    exactly two pieces. A repeated criterion keeps its last rating."""
    def build(ps: Column) -> Column:
        entries = F.transform(ps, lambda p: F.struct(p[0].alias("key"), p[1].alias("value")))
        return F.when(F.forall(ps, lambda p: F.size(p) == 2), F.map_from_entries(N.last_wins(entries, "key")))

    return N.let(parts, build)


def complex_details(fetched: DataFrame) -> DataFrame:
    """One row per current complex page with every extracted field.

    Columns: url, page_id, fetched_at, has_block, h1, params (array<struct<label,
    value_text>> of known labels present), expert, people, builder, address,
    metro, sales_status, apartments, floors, ceiling, project_type, parking,
    deadline, description.
    """
    return apply_stages(complex_pages(fetched), _complex_stages())


@cached_stages
def _complex_stages() -> list:
    """Select stages of :func:`complex_details`. Each stage materialises the
    elements the next stage scopes into, so no element search is repeated
    inside another."""
    stages: list = []
    nodes = F.col("nodes")
    col = F.col
    stages.append([
        "url",
        "page_id",
        "fetched_at",
        "nodes",
        N.first_of(nodes, "block").alias("block"),
        N.first_of(nodes, "h1").alias("h1_node"),
        N.first_of(nodes, "description").alias("desc_div"),
    ])
    stages.append(["*", (N.descendants(nodes, col("block"))).alias("bnodes")])
    bnodes = col("bnodes")
    stages.append([
        "*",
        N.pair_by_position(
            F.transform(N.inside(bnodes, "name", col("block")), N.text), N.inside(bnodes, "value", col("block"))
        ).alias("pairs"),
        N.first_of(bnodes, "deadline", col("block")).alias("deadline_card"),
    ])

    def value_of(label: str) -> Column:
        return N.first(F.filter(col("pairs"), lambda e: e["label"] == F.lit(label)))["value"]

    stages.append([
        "*",
        *[value_of(lab).alias(f"v{i}") for i, lab in enumerate(KNOWN_LABELS)],
        N.first_of(bnodes, "title", col("deadline_card")).alias("deadline_title"),
    ])
    v = {lab: col(f"v{i}") for i, lab in enumerate(KNOWN_LABELS)}
    stages.append([
        "*",
        *[N.first_of(bnodes, f"crit{i}", v[PEOPLE]).alias(f"crit{i}") for i in range(3)],
        N.first_of(bnodes, "aggregate", v[PEOPLE]).alias("agg"),
        _expert_parts(bnodes, v[EXPERT]).alias("expert_parts"),
    ])
    stages.append([
        "*",
        *[N.first_of(bnodes, "crit_label", col(f"crit{i}")).alias(f"crit_label{i}") for i in range(3)],
        *[_stars(bnodes, col(f"crit{i}")).alias(f"crit_stars{i}") for i in range(3)],
        N.first_of(bnodes, "count", col("agg")).alias("agg_count"),
        _stars(bnodes, col("agg")).alias("agg_stars"),
    ])
    complete = v[PEOPLE].isNotNull() & col("agg").isNotNull() & col("agg_count").isNotNull()
    for i in range(3):
        complete = complete & col(f"crit{i}").isNotNull() & col(f"crit_label{i}").isNotNull()
    people = F.when(
        complete,
        F.struct(
            _score(col("agg_stars")).alias("score"),
            col("agg_stars.max").alias("max"),
            normalize_ws(N.text(col("agg_count"))).alias("voters"),
            F.array(
                *[
                    F.struct(
                        normalize_ws(N.text(col(f"crit_label{i}"))).alias("label"),
                        _score(col(f"crit_stars{i}")).alias("score"),
                        col(f"crit_stars{i}.max").alias("max"),
                    )
                    for i in range(3)
                ]
            ).alias("criteria"),
        ),
    )
    link = N.first_of(bnodes, "link", v[BUILDER])
    rating = N.first_of(bnodes, "builder_rating", v[BUILDER])
    p = N.first_of(bnodes, "p", v[ADDRESS])
    gps = N.first_of(bnodes, "gps", v[ADDRESS])
    spans = F.transform(N.inside(bnodes, "span", col("deadline_title")), lambda x: ustrip(N.text(x)))
    stages.append([
        "url",
        "page_id",
        "fetched_at",
        "nodes",
        "bnodes",
        "block",
        "h1_node",
        "desc_div",
        "pairs",
        *[f"v{i}" for i in range(len(KNOWN_LABELS))],
        "expert_parts",
        people.alias("people"),
        link.alias("b_link"),
        rating.alias("b_rating"),
        p.alias("a_p"),
        gps.alias("a_gps"),
        spans.alias("deadline_spans"),
        F.transform(N.inside(nodes, "p", col("desc_div")), N.text).alias("desc_ps"),
    ])

    def text_of(lab: str) -> Column:
        return normalize_ws(N.text(v[lab]))

    def first_text(sel: str, lab: str) -> Column:
        return normalize_ws(N.text(N.first_of(bnodes, sel, v[lab])))

    spans = col("deadline_spans")
    stages.append([
        "url",
        "page_id",
        "fetched_at",
        col("block").isNotNull().alias("has_block"),
        ustrip(N.text(col("h1_node"))).alias("h1"),
        F.filter(
            F.transform(
                col("pairs"),
                lambda e: F.struct(e["label"].alias("label"), N.text(e["value"]).alias("value_text")),
            ),
            lambda e: e["label"].isin(KNOWN_LABELS),
        ).alias("params"),
        _expert(col("expert_parts")).alias("expert"),
        "people",
        F.when(
            col("b_link").isNotNull(),
            F.struct(
                normalize_ws(N.text(col("b_link"))).alias("name"),
                F.coalesce(normalize_ws(N.text(col("b_rating"))), F.lit("")).alias("rating"),
            ),
        ).alias("builder"),
        F.when(
            col("a_p").isNotNull() & col("a_gps").isNotNull(),
            F.struct(normalize_ws(N.text(col("a_p"))).alias("text"), normalize_ws(N.text(col("a_gps"))).alias("gps")),
        ).alias("address"),
        first_text("blank", METRO).alias("metro"),
        text_of(SALES).alias("sales_status"),
        first_text("spl", APARTMENTS).alias("apartments"),
        text_of(FLOORS).alias("floors"),
        text_of(CEILING).alias("ceiling"),
        text_of(PROJECT).alias("project_type"),
        text_of(PARKING).alias("parking"),
        N.let(
            spans,
            lambda sp: F.when(
                F.size(sp) >= 2,
                F.struct(
                    F.element_at(sp, 1).alias("key"),
                    F.element_at(sp, 2).alias("status"),
                    F.coalesce(F.try_element_at(sp, F.lit(3)), F.lit("")).alias("buildings"),
                ),
            ),
        ).alias("deadline"),
        F.when(col("desc_div").isNotNull(), normalize_ws(F.array_join(col("desc_ps"), " "))).alias("description"),
    ])
    return stages
