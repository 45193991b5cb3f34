"""Golden cases for HTML extraction: listing, flat and complex pages."""

import random

import pyarrow as pa

from estatelens.functions.html import PageReader, Selector, select_nodes
from estatelens.operators import complexes as C
from estatelens.operators import elements
from estatelens.operators import flats as FL
from estatelens.operators import listings as L
from estatelens.operators import pages as P
from tests.pages import (
    COMPLEX_DETAIL,
    COMPLEX_LISTING,
    FLAT_DETAIL,
    FLATS_LISTING,
    ROOT,
    fetched_df,
    page,
    regions_df,
)


def test_parser_repairs_markup():
    html = '<div id="x"><p>a<p>b</div><script>var s = "<div id=\'x\'>";</script><div id="x">c &amp; d<br>e'
    nodes = select_nodes(html, {"x": Selector(tag="div", id="x"), "p": Selector(tag="p")})
    xs = [n for n in nodes if n["sel"] == "x"]
    ps = [n for n in nodes if n["sel"] == "p"]
    assert len(xs) == 2, "script text must not create elements"
    assert [p["texts"] for p in ps] == [["a"], ["b"]], "a new p closes the open one"
    assert xs[0]["texts"] == ["a", "b"]
    assert xs[1]["texts"] == ["c & d", "e"], "entities decoded, void br never opens, EOF closes"
    assert all(p["node_id"] > xs[0]["node_id"] and p["node_id"] <= xs[0]["end_id"] for p in ps)


def test_class_rules():
    html = '<a class="title bind-click">1</a><a class="title">2</a><div class="star on"></div><div class="star"></div>'
    sels = {"exact": Selector(tag="a", cls="title bind-click"), "star": Selector(tag="div", cls_search="star .*")}
    nodes = select_nodes(html, sels)
    assert [n["texts"] for n in nodes if n["sel"] == "exact"] == [["1"]]
    assert len([n for n in nodes if n["sel"] == "star"]) == 1


def test_complex_detail_golden(spark):
    fetched = fetched_df(spark, [(1, ROOT + "/zhk/1-obj/", 0, 200, COMPLEX_DETAIL)])
    r = C.complex_details(fetched).collect()[0]
    assert r["expert"] == {"цена": "4 из 5"}
    assert [(c["label"], c["score"], c["max"]) for c in r["people"]["criteria"]] == [
        ("Расположение", 2.0, 2),
        ("Проект", 1.0, 2),
        ("Риски", 1.5, 2),
    ]
    assert (r["people"]["score"], r["people"]["max"], r["people"]["voters"]) == (1.5, 2, "12 оценок")
    assert (r["builder"]["name"], r["builder"]["rating"]) == ("Строй", "A")
    assert (r["address"]["text"], r["address"]["gps"]) == ("ул. Лесная, 5", "55.80, 37.51")
    assert r["metro"] == "Сокол"
    assert r["sales_status"] == "В продаже"
    assert r["apartments"] == "320"
    assert r["floors"] == "12-17"
    assert r["ceiling"] == "2,7 м"
    assert r["project_type"] == "Монолит"
    assert r["parking"] == "Есть"
    assert (r["deadline"]["key"], r["deadline"]["status"], r["deadline"]["buildings"]) == ("Срок сдачи", "Сдан", "")
    assert r["description"] == "Рядом парк. Есть школа."
    assert r["h1"] == "ЖК Север"
    labels = [p["label"] for p in r["params"]]
    assert "Класс" not in labels and len(labels) == 11


def _complex_with(spark, body):
    fetched = fetched_df(spark, [(1, ROOT + "/zhk/1-obj/", 0, 200, page(body))])
    return C.complex_details(fetched).collect()[0]


def test_complex_edge_cases(spark):
    # Expert entry without an em dash voids the whole map; stars (5, 3, 2) give 3.0.
    r = _complex_with(
        spark,
        '<div id="parameters-block"><div class="name">Экспертный рейтинг</div><div class="value">'
        '<a data-popup-text="Цена — 4"></a><a data-popup-text="Качество"></a></div>'
        '<div class="name">Застройщик</div><div class="value"><a class="link">X</a></div>'
        '<div class="name">Адрес</div><div class="value"><p>street</p></div>'
        '<div class="card-info deadline"><div class="title"><span>Only</span></div></div></div>',
    )
    assert r["expert"] is None
    assert r["builder"]["rating"] == ""
    assert r["address"] is None
    assert r["deadline"] is None
    assert r["people"] is None
    stars = "".join(['<div class="star on"></div>'] * 3 + ['<div class="star off"></div>'] * 2)
    risky = "".join(['<div class="star off"></div>'] * 4 + ['<div class="star x"></div>'])
    crit = (
        '<div class="criterion location"><div class="criterion_label">L</div>' + stars + "</div>"
        '<div class="criterion project"><div class="criterion_label">P</div>'
        + "".join(['<div class="star on"></div>'] * 4 + ['<div class="star on off"></div>'])
        + "</div>"
        '<div class="criterion risks"><div class="criterion_label">R</div>' + risky + "</div>"
    )
    r = _complex_with(
        spark,
        '<div id="parameters-block"><div class="name">Народный рейтинг</div><div class="value">'
        + crit
        + '<div class="aggregate">'
        + stars
        + '<div class="count">7</div></div></div></div>',
    )
    assert [c["score"] for c in r["people"]["criteria"]] == [3.0, 4.5, -0.5]
    r = _complex_with(
        spark,
        '<div id="parameters-block"><div class="name">Народный рейтинг</div><div class="value">'
        '<div class="criterion location"><div class="criterion_label">L</div></div>'
        '<div class="aggregate"><div class="count">7</div></div></div></div>',
    )
    assert r["people"] is None


def test_flat_detail_golden(spark):
    fetched = fetched_df(spark, [(1, ROOT + "/flats/1/", 0, 200, FLAT_DETAIL)])
    r = FL.with_merged_fields(FL.flat_details(fetched)).collect()[0]
    assert r["main"]["main_Адрес"] == ["Москва", "ул. Лесная, 5"]
    assert r["main"]["main_Метро"] == ["Сокол", "10 мин", "пешком"]
    assert r["main"]["main_Цена"] == ["5 400 000 руб.\n\t(120 000 руб./м²)"]
    assert r["description"] == ["Светлая квартира", "ЖК Green Park"]
    assert [(h["label"], h["value"]) for h in r["house"]] == [("sub_Лифтов", "2")]
    assert r["complex_link"] == "/zhk/1-obj/"
    assert r["fields"]["desc_Описание квартиры"] == ["Светлая квартира", "ЖК Green Park"]
    assert r["fields"]["sub_Лифтов"] == ["2"]


def test_listing_golden(spark):
    fetched = fetched_df(
        spark,
        [
            (1, ROOT + "/new-flats/", 0, 200, FLATS_LISTING),
            (2, ROOT + "/new-flats/?page=0", 1, 200, FLATS_LISTING),
            (3, ROOT + "/buildings/?Building_page=1", 2, 200, COMPLEX_LISTING),
            # A later failed fetch and an exact copy must not change the current page.
            (4, ROOT + "/new-flats/?page=0", 3, 503, None),
            (2, ROOT + "/new-flats/?page=0", 1, 200, FLATS_LISTING),
        ],
    )
    regions = regions_df(spark)
    links = L.extract_flat_links(fetched, regions).orderBy("pos").collect()
    assert [(x["pos"], x["href"], x["url"]) for x in links] == [
        (0, "/flats/1/", ROOT + "/flats/1/"),
        (1, "/flats/2/", ROOT + "/flats/2/"),
    ]
    counts = L.flats_page_count(fetched, regions).collect()
    assert [(c["total"], c["last_page"]) for c in counts] == [(1200, 21)]
    cards = L.complex_cards(fetched, regions).collect()
    assert [(c["pos"], c["name"], c["link"], c["white"], c["black"]) for c in cards] == [
        (0, "ЖК Север", "/zhk/1-obj/", "W", "")
    ]
    assert [r["last_page"] for r in L.complexes_page_count(fetched, regions).collect()] == [14]
    plan = L.plan_complexes_pages(fetched, regions, limit=2).orderBy("page_num").collect()
    assert [p["page_num"] for p in plan] == [1, 2]
    plan = L.plan_flats_pages(fetched, regions, limit=2).orderBy("page_num").collect()
    assert [p["page_num"] for p in plan] == [0, 1, 2]


def test_last_page_formula(spark):
    rows = []
    for i, total in enumerate([0, 59, 60, 121]):
        root = f"https://r{i}.test.example"
        rows.append((i, root + "/new-flats/", 0, 200, page(f'<span class="count">1</span><span class="count">{total}</span>')))
    fetched = fetched_df(spark, rows)
    regions = spark.createDataFrame(
        [(f"R{i}", f"https://r{i}.test.example", "x", False) for i in range(4)],
        "region string, root_url string, city string, lists_complexes boolean",
    )
    got = {r["region"]: r["last_page"] for r in L.flats_page_count(fetched, regions).collect()}
    assert got == {"R0": 1, "R1": 1, "R2": 2, "R3": 3}


def test_latest_page_prefers_newest_then_larger_id(spark):
    fetched = fetched_df(
        spark,
        [
            (1, ROOT + "/flats/1/", 5, 200, "a"),
            (2, ROOT + "/flats/1/", 5, 200, "b"),
            (3, ROOT + "/flats/1/", 9, 404, "gone"),
            (4, ROOT + "/flats/1/", 9, 200, None),
        ],
    )
    r = P.latest_fetch_per_url(fetched).collect()[0]
    assert (r["page_id"], r["html"], r["fetches"]) == (2, "b", 4)
    assert P.latest_pages(fetched).select("page_id").collect()[0][0] == 2


def test_few_pages_are_held_parsed_at_once():
    # One scan batch holds thousands of pages; their elements together would need many times its size.
    body = "<div class='name'>x</div>" * 4000
    batch = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(60)], "html": [body] * 59 + [None]})
    parts = list(elements._parse_batches({"n": Selector(tag="div", cls="name")}, "html", ["url"])(iter([batch])))
    assert max(part.num_rows for part in parts) * len(body) <= 2 * elements.PARSED_BYTES
    assert [url for part in parts for url in part["url"].to_pylist()] == batch["url"].to_pylist()
    assert [nodes and len(nodes) for part in parts for nodes in part["nodes"].to_pylist()] == [4000] * 59 + [None]


def test_plain_and_odd_markup_build_the_same_tree():
    # Made-up markup. The comment at the end adds no element, but sends the page through the general parser.
    tags = ["<p>", "</p>", "<li>", "</li>", "<ul>", "</ul>", "<div class='name'>", "</div>", "a&amp;b", "<br/>", "x > y",
            "<script>", "</script>", "<title>", "</title>", "<DIV CLASS='name' id=\"1\">", "<img src='1'>", "</b>", " "]
    reader = PageReader({"n": Selector(cls="name"), "p": Selector(tag="p"), "li": Selector(tag="li"), "img": Selector(tag="img")})
    choose, plain = random.Random(5), 0
    for _ in range(3000):
        page = "".join(choose.choices(tags, k=12))
        plain += reader._select_plain(page) is not None
        if "<script>" not in page and "<title>" not in page:
            assert reader._select_plain(page + "<!-- -->") is None
            assert reader.select(page) == reader.select(page + "<!-- -->"), page
    assert plain > 500
