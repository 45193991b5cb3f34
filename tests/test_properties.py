"""Property tests: render then extract returns the input; cleaning and
naming are idempotent; results do not depend on partitioning."""

import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatelens.functions.text import normalize_ws, safe_name_py
from estatelens.operators import flats as FL
from estatelens.operators import listings as L
from estatelens.operators.reshape import unique_names
from estatelens.plans import listings as PL
from tests.pages import ROOT, fetched_df, page

# Made-up label and value text: letters, digits, punctuation and odd spaces.
WORD = st.text(alphabet=st.sampled_from(list("абвгдеёжАБВabcXYZ0129.,-/²&<>\"'")), min_size=1, max_size=8)
SPACE = st.sampled_from([" ", "\t", "\n", "\xa0", "  ", "\r\n"])
VALUE = st.lists(st.tuples(SPACE, WORD, SPACE), min_size=1, max_size=3)
FIELDS = st.dictionaries(WORD, VALUE, min_size=1, max_size=5)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _render(fields):
    parts = []
    for label, items in fields.items():
        value = "".join(f"<span>{html.escape(a + w + b)}</span>" for a, w, b in items)
        parts.append(f'<div class="name">{html.escape(label)}</div><div class="value">{value}</div>')
    return page('<div id="info-about">' + "".join(parts) + '</div><div id="bottom-text"><p>x</p></div>')


@SETTINGS
@given(st.lists(FIELDS, min_size=1, max_size=4))
def test_render_then_extract_returns_fields(spark, pages):
    rows = [(i, f"{ROOT}/flats/{i}/", i, 200, _render(fields)) for i, fields in enumerate(pages)]
    got = {r["url"]: r["main"] for r in FL.flat_details(fetched_df(spark, rows)).collect()}
    for i, fields in enumerate(pages):
        expect = {f"main_{label}": [w for _, w, _ in items] for label, items in fields.items()}
        assert got[f"{ROOT}/flats/{i}/"] == expect


@SETTINGS
@given(st.lists(st.text(max_size=12), min_size=1, max_size=10))
def test_normalize_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_ws(F.col("t")).alias("a"))
    twice = once.select("a", normalize_ws(F.col("a")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in twice)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=1, max_size=12))
def test_names_are_safe_unique_and_stable(keys):
    names = unique_names(keys)
    values = list(names.values())
    assert len({v.lower() for v in values}) == len(values)
    assert all(safe_name_py(v) == v for v in values)
    assert unique_names(list(reversed(keys))) == names


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from estatelens.sources import tables as S

    fetched = S.fetched_pages(spark, sf001)
    regions = S.site_regions(spark, sf001)
    a = sorted(map(tuple, L.extract_flat_links(fetched, regions).collect()))
    b = sorted(map(tuple, L.extract_flat_links(fetched.repartition(13, "page_id"), regions).collect()))
    assert a == b
    c = sorted(map(tuple, PL.attach(fetched.repartition(7), regions).collect()), key=repr)
    d = sorted(map(tuple, PL.attach(fetched, regions).collect()), key=repr)
    assert c == d
