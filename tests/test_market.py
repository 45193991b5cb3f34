"""Neighbours, spellings and medians against plain versions that compare everything; all rows are made up for the test."""

import math
import random
from statistics import median

import pytest

from estatelens.operators.groups import linked_groups
from estatelens.operators.medians import medians_by_day
from estatelens.operators.nearest import nearest_neighbours
from estatelens.operators.offers import better_offers
from estatelens.operators.spellings import canonical_labels
from estatelens.plans import complexes, flats, market, records, streams
from estatelens.session import scratch_path


def plain_distance(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    x = [(math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)) for lat, lon in ((lat1, lon1), (lat2, lon2))]
    return 2 * 6371 * math.asin(min(1, math.dist(*x) / 2))


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_neighbours_equal_all_pairs(spark, k):
    rng = random.Random(k)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    places += [(55.75 + rng.gauss(0, 1e-3), 37.6 + rng.gauss(0, 1e-3)) for _ in range(80)]
    places += [(10.0, 179.9999), (10.0, -179.9999), (10.001, 180.0), (10.001, -180.0), (90.0, 5.0), (90.0, 100.0), (-90.0, 0.0)]
    places += [(59.9, 30.3)] * 12
    points = {f"p{i:03}": p for i, p in enumerate(places)}
    got = {}
    for r in nearest_neighbours(spark.createDataFrame([(i, *p) for i, p in points.items()], "id string, lat double, lon double"), k).collect():
        got.setdefault(r.id, []).append((r["rank"], r.neighbour, r.distance_km))
    assert set(got) == set(points)
    for i, p in points.items():
        want = sorted((round(plain_distance(p, q), 5), j) for j, q in points.items() if j != i)[:k]
        found = sorted(got[i])
        assert [x[0] for x in found] == list(range(1, k + 1))
        assert [x[2] for x in found] == pytest.approx([d for d, _ in want], abs=2e-5)
        assert all(plain_distance(p, points[j]) == pytest.approx(d, abs=2e-5) for _, j, d in found)
    assert [x[1] for x in sorted(got["p130"])] == [f"p{i}" for i in range(127, 139) if i != 130][:k]


def test_fewer_points_than_neighbours(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 90.0), ("c", 0.0, 180.0)], "id string, lat double, lon double")
    got = {(r.id, r["rank"]): (r.neighbour, r.distance_km) for r in nearest_neighbours(points, 5).collect()}
    assert got["a", 2] == ("c", pytest.approx(6371 * math.pi)) and len(got) == 6
    assert nearest_neighbours(points.where("id = 'a'"), 5).collect() == []


@pytest.mark.parametrize("k", [1, 3])
def test_better_offers_equal_all_pairs(spark, k):
    """Many equal prices and areas, one place with most offers, neighbours without offers."""
    rng = random.Random(k)
    offers = [(f"u{i:03}", rng.choice("aaaabcd"), rng.choice("12"), rng.randrange(20, 32) / 2, rng.randrange(1, 25)) for i in range(250)]
    near = [("a", "b", 1.0), ("a", "c", 2.5), ("b", "a", 1.0), ("c", "a", 2.5), ("c", "x", 3.0), ("d", "x", 4.0), ("x", "a", 9.0)]
    want = []
    for url, place, rooms, area, price in offers:
        better = sorted((p, u, km) for u, at, r, size, p in offers for start, end, km in near
                        if (start, end) == (place, at) and r == rooms and size >= area and p < price)
        want += [(url, n, u, price - p, km) for n, (p, u, km) in enumerate(better[:k], 1)]
    got = better_offers(
        spark.createDataFrame(offers, "url string, place string, rooms string, area double, price long"),
        spark.createDataFrame(near, "place string, neighbour string, distance_km double"), k,
    )
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_labels(pages):
    text = {label: " ".join(label.lower().split()) for label in pages}
    group = {label: label for label in pages}
    for a in pages:
        for b in pages:
            if group[a] != group[b] and one_edit(text[a], text[b]):
                old, new = group[a], group[b]
                group = {x: new if g == old else g for x, g in group.items()}
    return {a: min((-pages[b], b) for b in pages if group[a] == group[b])[1] for a in pages}


def test_canonical_labels_equal_all_pairs(spark):
    rng = random.Random(3)
    labels = {"".join(rng.choice("абвгдежз Б \t") for _ in range(rng.randrange(0, 7))) for _ in range(150)}
    labels |= {"x" * i for i in range(20, 60)} | {"main_Этаж", "main_Етаж", "main_ Этаж ", "main_этаж ", "ab", "ba", "𝄞a", "a"}
    pages = {label: rng.randrange(1, 6) for label in labels}
    got = canonical_labels(spark.createDataFrame(list(pages.items()), "label string, pages long")).collect()
    assert {r.label: r.canonical for r in got} == plain_labels(pages)
    assert {r.label: r.pages for r in got} == pages


def test_groups_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (5000, 5000)]
    got = dict(linked_groups(spark.createDataFrame(links, "a long, b long")).collect())
    assert set(got) == {*range(201), *range(1000, 1100), 5000}
    assert len({got[i] for i in range(201)}) == len({got[i] for i in range(1000, 1100)}) == 1
    assert len(set(got.values())) == 3


def test_medians_of_changing_numbers(spark):
    rng = random.Random(9)
    changes, totals, want = [], [], {}
    for region, days in (("a", 30), ("b", 4)):
        held = []
        for day in range(1, days + 1):
            for _ in range(rng.randrange(12)):
                if held and rng.random() < 0.45:
                    changes.append((region, day, held.pop(rng.randrange(len(held))), -1))
                else:
                    held.append(rng.choice([rng.randrange(10**6), 4096 * rng.randrange(3), 10**12]))
                    changes.append((region, day, held[-1], 1))
            totals.append((region, day, days, len(held)))
            if held:
                want[region, day] = median(held)
    got = medians_by_day(
        spark.createDataFrame(changes, "region string, day_no int, value long, change int"),
        spark.createDataFrame(totals, "region string, day_no int, days int, n long"),
    )
    assert {(r.region, r.day_no): r["median"] for r in got.collect()} == want


def test_complex_offers_equal_the_single_reports(spark, sf001):
    """Every column as the report on it alone gives it."""
    offers = {r.url: r for r in market.complex_offers(spark, sf001).collect()}
    prices = {r.url: r for r in streams.stream_latest_flat_prices(spark, sf001).collect()}
    rooms = {r.url: (r.fields or {}).get("main_Комнат") for r in flats.flat_main_fields(spark, sf001).collect()}
    own = {}
    for r in flats.flats_joined_to_complexes(spark, sf001).where("complex_url is not null").collect():
        own.setdefault(r.complex_url, []).append(r.url)
    pages = {name: {r.url: r[name] for r in report(spark, sf001).collect()} for name, report in
             (("status", complexes.sales_status), ("score", complexes.aggregate_rating), ("name", complexes.builder_info))}
    deadlines = {r.url: r.status for r in complexes.complex_deadline(spark, sf001).collect()}
    assert set(offers) == set(pages["score"]) | set(own)
    for url, r in offers.items():
        known = [prices[u] for u in own.get(url, [])]
        price, ppm = ([p[c] for p in known if p[c] is not None] for c in ("price", "per_m2"))
        assert (r.flats, r.priced, r.min_price, r.median_ppm) == (len(known), len(price), min(price, default=None), median(ppm) if ppm else None)
        assert (r.status, r.score, r.builder, r.deadline) == (*(pages[c].get(url) for c in ("status", "score", "name")), deadlines.get(url))
        cheapest = {}
        for p in known:
            if p.price is not None and len(rooms[p.url] or []) == 1:
                cheapest[rooms[p.url][0]] = min(p.price, cheapest.get(rooms[p.url][0], p.price))
        assert r.cheapest == cheapest


def test_reports_read_alike_from_stored_records(spark, sf001):
    path = scratch_path(spark, "records")
    stored = records.flat_records_table(spark, sf001, path)
    assert stored.count() == stored.select("kind", "url").distinct().count()
    for report in (market.nearest_complexes, market.merge_label_spellings, market.flat_price_against_peers, market.delivery_calendar):
        assert sorted(report(spark, sf001).collect(), key=repr) == sorted(report(spark, sf001, records=path).collect(), key=repr)
