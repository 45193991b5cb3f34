"""Reports that compare offers: neighbours, peers and the market from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.text import UNICODE_SPACE, money
from estatelens.operators import cleaning as CL
from estatelens.operators import flats as FL
from estatelens.operators import pages as P
from estatelens.operators.elements import spread_for_python
from estatelens.operators.medians import medians_by_day
from estatelens.operators.nearest import nearest_neighbours
from estatelens.operators.offers import better_offers
from estatelens.operators.spellings import canonical_labels
from estatelens.plans import complexes as PC
from estatelens.plans import flats as PF
from estatelens.plans.analytics import AREA
from estatelens.plans.listings import utc_day
from estatelens.plans.records import current_records
from estatelens.session import ensure_checkpoint_dir
from estatelens.sources import tables as S
from estatelens.streaming.fetch_log import fetch_prices

_NUMBER = rf"{UNICODE_SPACE}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){UNICODE_SPACE}*"
GPS = rf"^{_NUMBER},{_NUMBER}\z"


def nearest_complexes(spark: SparkSession, base_dir: str, k: int = 5, records: str | None = None) -> DataFrame:
    """The ``k`` nearest other complexes of each complex whose page gives its coordinates."""
    ensure_checkpoint_dir(spark)
    degrees = lambda part: F.regexp_extract("gps", GPS, part).try_cast("double")
    points = current_records(spark, base_dir, "complex", records).select(F.col("url").alias("id"), degrees(1).alias("lat"), degrees(2).alias("lon"))
    near = nearest_neighbours(points.where("lat between -90 and 90 and lon between -180 and 180"), k)
    return near.select(F.col("id").alias("url"), "rank", F.col("neighbour").alias("neighbour_url"), "distance_km")


def merge_label_spellings(spark: SparkSession, base_dir: str, records: str | None = None) -> DataFrame:
    """Every flat field label with its page count and the spelling that stands for it."""
    ensure_checkpoint_dir(spark)
    flats = current_records(spark, base_dir, "flat", records)
    labels = flats.select(F.explode(F.map_keys("fields")).alias("label")).groupBy("label").agg(F.count("*").alias("pages"))
    return canonical_labels(labels)


def flat_price_against_peers(spark: SparkSession, base_dir: str, records: str | None = None) -> DataFrame:
    """Price per m² of each flat beside those with as many rooms in the same complex.

    Ranks and medians come from the number of flats at each price, so the flats of a
    large complex are never gathered in one place.
    """
    flats = current_records(spark, base_dir, "flat", records).select(
        "url", "complex_url", F.array_join(F.col("fields")[CL.ROOMS], ", ").alias("rooms"),
        money(CL.split_price(F.col("fields")[CL.PRICE])["per_m2"]).alias("ppm"),
    ).where("ppm is not null and complex_url is not null")
    group = Window.partitionBy("complex_url", "rooms")
    upto = F.sum("n").over(group.orderBy("ppm"))
    counts = flats.groupBy("complex_url", "rooms", "ppm").agg(F.count("*").alias("n")).select(
        "*", F.sum("n").over(group).alias("peers"), (upto - F.col("n")).alias("cheaper"), upto.alias("upto")
    )
    # The first price that reaches each middle rank; both are one for an odd number.
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("ppm"))).over(group)
    middle = (at(F.floor((F.col("peers") + 1) / 2)) + at(F.floor(F.col("peers") / 2) + 1)) / 2
    prices = counts.select(F.col("complex_url").alias("of"), F.col("rooms").alias("of_rooms"), F.col("ppm").alias("of_ppm"), "peers", "cheaper", middle.alias("median_ppm"))
    same = (F.col("complex_url") == F.col("of")) & F.col("rooms").eqNullSafe(F.col("of_rooms")) & (F.col("ppm") == F.col("of_ppm"))
    ratio = F.when(F.col("median_ppm") != 0, F.col("ppm") / F.col("median_ppm"))
    return flats.join(prices, same).select("url", "complex_url", "rooms", "ppm", "peers", "median_ppm", ratio.alias("ratio"), "cheaper")


def daily_prices(spark: SparkSession, base_dir: str, price: str) -> DataFrame:
    """What each day's fetches change: ``region, day, ppm, old, new`` per flat fetched on it.

    ``ppm`` is the ``price`` column of :func:`fetch_prices` in the day's last fetch,
    ``old`` that of the last fetch before the day, ``new`` marks a flat's first day.
    """
    fetched, regions = S.fetched_pages(spark, base_dir), S.site_regions(spark, base_dir)
    flats = P.successful(fetched).where(F.col("url").contains(FL.FLAT_MARKER))
    prices = fetch_prices(spread_for_python(flats))
    daily = prices.groupBy("url", utc_day(F.col("fetched_at")).alias("day")).agg(F.max_by(price, F.struct("fetched_at", "page_id")).alias("ppm"))
    days = Window.partitionBy("url").orderBy("day")
    steps = P.with_region(daily, regions).where("region is not null")
    return steps.select("region", "day", "ppm", F.lag("ppm").over(days).alias("old"), (F.row_number().over(days) == 1).alias("new"))


def flat_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """How asking prices move per region and day, each flat compared only with itself.

    A day's change is the geometric mean over all flats priced before and after it.
    Flats that are not fetched count as unchanged, from the running number of priced ones.
    """
    steps = daily_prices(spark, base_dir, "price")
    now, before = F.coalesce(F.col("ppm") > 0, F.lit(False)), F.coalesce(F.col("old") > 0, F.lit(False))
    moved = now & before & (F.col("ppm") != F.col("old"))
    days = steps.groupBy("region", "day").agg(
        (F.count_if(now) - F.count_if(before)).alias("more"),
        F.count_if(before & ~now).alias("lost"),
        F.count_if(moved).alias("changed"),
        F.coalesce(F.sum(F.when(moved, F.log(F.col("ppm") / F.col("old")))), F.lit(0.0)).alias("logs"),
    )
    so_far = Window.partitionBy("region").orderBy("day")
    priced = F.coalesce(F.sum("more").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    matched = days.withColumn("matched", priced - F.col("lost"))
    change = F.when(F.col("matched") > 0, F.col("logs") / F.col("matched")).otherwise(0.0)
    return matched.select("region", "day", "matched", "changed", (100 * F.exp(F.sum(change).over(so_far))).alias("price_index"))


QUARTER = rf"(?iu)^{UNICODE_SPACE}*([1-4]){UNICODE_SPACE}*кв\.{UNICODE_SPACE}*([0-9]{{4}}){UNICODE_SPACE}*\z"


def delivery_calendar(spark: SparkSession, base_dir: str, records: str | None = None) -> DataFrame:
    """Flats due per region and quarter, and those that postponements moved into or out of it."""
    items = F.col("fields")[CL.DEADLINE]
    part = lambda item, n: F.regexp_extract(item, QUARTER, n).try_cast("int")
    quarter = lambda item: F.when(item.rlike(QUARTER), F.struct(part(item, 2).alias("year"), part(item, 1).alias("quarter")))
    flats = current_records(spark, base_dir, "flat", records).where("region is not null").select(
        "region", "complex_url", quarter(F.try_element_at(items, F.lit(-1))).alias("due"), quarter(F.try_element_at(items, F.lit(1))).alias("planned")
    )
    moved = F.coalesce(F.col("due") != F.col("planned"), F.lit(False))
    due = F.struct(F.col("due").alias("at"), F.lit(1).alias("due"), "complex_url", moved.cast("int").alias("moved_in"), F.lit(0).alias("moved_out"))
    left = F.struct(F.col("planned").alias("at"), F.lit(0).alias("due"), F.lit(None).cast("string").alias("complex_url"), F.lit(0).alias("moved_in"), F.lit(1).alias("moved_out"))
    events = flats.select("region", F.explode(F.when(moved, F.array(due, left)).otherwise(F.array(due))).alias("e")).select("region", "e.*")
    return events.groupBy("region", F.col("at.year").alias("year"), F.col("at.quarter").alias("quarter")).agg(
        F.sum("due").alias("due"), F.count_distinct("complex_url").alias("complexes"), F.sum("moved_in").alias("moved_in"), F.sum("moved_out").alias("moved_out")
    )


def complex_offers(spark: SparkSession, base_dir: str, records: str | None = None) -> DataFrame:
    """What buyers compare on one row per complex: its page's facts and the prices of its flats.

    Complexes without flats and those that only flats name have a row too.
    """
    ensure_checkpoint_dir(spark)
    amount = lambda part: money(CL.split_price(F.col("fields")[CL.PRICE])[part])
    rooms = F.col("fields")[CL.ROOMS]
    flats = current_records(spark, base_dir, "flat", records).where("complex_url is not null").select(
        F.col("complex_url").alias("url"), F.when(F.size(rooms) == 1, rooms[0]).alias("rooms"), amount("total").alias("price"), amount("per_m2").alias("ppm")
    ).checkpoint()  # read twice below, and the pages only once
    prices = flats.groupBy("url").agg(
        F.count("*").alias("flats"), F.count("price").alias("priced"), F.min("price").alias("min_price"), F.percentile("ppm", F.lit(0.5)).alias("median_ppm")
    )
    lowest = flats.where("rooms is not null and price is not null").groupBy("url", "rooms").agg(F.min("price").alias("price"))
    cheapest = lowest.groupBy("url").agg(F.map_from_entries(F.collect_list(F.struct("rooms", "price"))).alias("cheapest"))
    pages = current_records(spark, base_dir, "complex", records).select("url", "name", "builder", F.col("sales_status").alias("status"), "score", "deadline")
    offers = pages.join(prices, "url", "full").join(cheapest, "url", "left")
    none = F.lit(0).cast("bigint")
    return P.with_region(offers, S.site_regions(spark, base_dir)).select(
        "url", "region", "name", "builder", "status", "score", "deadline", F.coalesce("flats", none).alias("flats"), F.coalesce("priced", none).alias("priced"),
        "min_price", "median_ppm", F.coalesce("cheapest", F.create_map().cast("map<string,bigint>")).alias("cheapest"),
    )


def better_flats_nearby(spark: SparkSession, base_dir: str, k: int = 3, records: str | None = None) -> DataFrame:
    """The ``k`` cheapest flats in neighbouring complexes that are no smaller than a flat and cost less.

    Flats take part if their page gives a complex, a price, and one item each for rooms and area.
    """
    ensure_checkpoint_dir(spark)
    only = lambda label: F.when(F.size(F.col("fields")[label]) == 1, F.col("fields")[label][0])
    area = F.translate(F.regexp_extract(only(AREA), r"^[0-9]+(?:[.,][0-9]+)?", 0), ",", ".").try_cast("double")
    flats = current_records(spark, base_dir, "flat", records).select(
        "url", F.col("complex_url").alias("place"), only(CL.ROOMS).alias("rooms"), area.alias("area"),
        money(CL.split_price(F.col("fields")[CL.PRICE])["total"]).alias("price"),
    ).dropna().checkpoint()
    near = nearest_complexes(spark, base_dir, records=records)
    return better_offers(flats, near.select(F.col("url").alias("place"), F.col("neighbour_url").alias("neighbour"), "distance_km"), k)


def flat_market_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flats known, first seen and priced per region and day, and their median price per m².

    Each fetch of a flat takes its last price out of the region's counts and puts the
    new one in; flats that are not fetched on a day cost nothing on it.
    """
    ensure_checkpoint_dir(spark)
    steps = daily_prices(spark, base_dir, "per_m2").checkpoint()
    came = steps.select("region", "day", F.col("ppm").alias("value"), F.lit(1).alias("change"))
    went = steps.select("region", "day", F.col("old").alias("value"), F.lit(-1).alias("change"))
    changes = came.unionByName(went).where("value is not null").groupBy("region", "day", "value").agg(F.sum("change").alias("change")).where("change <> 0")
    region, so_far = Window.partitionBy("region"), Window.partitionBy("region").orderBy("day")
    priced = F.count("ppm") - F.count("old")
    totals = steps.groupBy("region", "day").agg(F.count_if("new").alias("new_flats"), priced.alias("priced")).select(
        "region", "day", F.sum("new_flats").over(so_far).alias("flats"), "new_flats", F.sum("priced").over(so_far).alias("priced"),
        F.row_number().over(so_far).alias("day_no"), F.count("*").over(region).cast("int").alias("days"),
    ).checkpoint()
    numbered = changes.join(totals.select("region", "day", "day_no"), ["region", "day"]).drop("day")
    medians = medians_by_day(numbered, totals.select("region", "day_no", "days", F.col("priced").alias("n")))
    return totals.join(medians, ["region", "day_no"], "left").select("region", "day", "flats", "new_flats", "priced", F.col("median").alias("median_ppm"))


# Reference SQL (DuckDB) that compares all pairs, or all flats with all days.
NEAREST_COMPLEXES_SQL = f"""
WITH places AS (
    SELECT url, TRY_CAST(trim(string_split(gps, ',')[1]) AS DOUBLE) AS lat, TRY_CAST(trim(string_split(gps, ',')[2]) AS DOUBLE) AS lon
    FROM ({PC.ADDRESS_INFO_SQL}) WHERE len(string_split(gps, ',')) = 2
),
pairs AS (
    SELECT a.url, b.url AS neighbour_url, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_km
    FROM places a JOIN places b ON a.url <> b.url
    WHERE abs(a.lat) <= 90 AND abs(b.lat) <= 90 AND abs(a.lon) <= 180 AND abs(b.lon) <= 180
)
SELECT url, CAST(turn AS INTEGER) AS rank, neighbour_url, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY distance_km, neighbour_url) AS turn FROM pairs
) WHERE turn <= 5
"""

FLAT_PRICE_AGAINST_PEERS_SQL = f"""
WITH {PF.flat_fields_cte("latest")},
f AS (
    SELECT p.url, j.complex_url, array_to_string(p.rooms, ', ') AS rooms, p.ppm
    FROM priced p JOIN ({PF.FLATS_JOINED_TO_COMPLEXES_SQL}) j USING (url)
    WHERE p.ppm IS NOT NULL AND j.complex_url IS NOT NULL
),
g AS (
    SELECT a.url, count(*) AS peers, median(b.ppm) AS median_ppm, count(*) FILTER (WHERE b.ppm < a.ppm) AS cheaper
    FROM f a JOIN f b ON a.complex_url = b.complex_url AND a.rooms IS NOT DISTINCT FROM b.rooms GROUP BY a.url
)
SELECT f.*, g.peers, g.median_ppm, CASE WHEN g.median_ppm <> 0 THEN f.ppm / g.median_ppm END AS ratio, g.cheaper
FROM f JOIN g USING (url)
"""

BETTER_FLATS_NEARBY_SQL = f"""
WITH {PF.flat_fields_cte("latest")},
f AS (
    SELECT p.url, j.complex_url, p.rooms[1] AS rooms, p.total AS price,
        TRY_CAST(replace(regexp_extract(a.items[1], '^[0-9]+([.,][0-9]+)?'), ',', '.') AS DOUBLE) AS area
    FROM priced p JOIN ({PF.FLATS_JOINED_TO_COMPLEXES_SQL}) j USING (url) JOIN fields a ON a.url = p.url AND a.label = 'Площадь'
    WHERE len(p.rooms) = 1 AND len(a.items) = 1
)
SELECT url, CAST(turn AS INTEGER) AS rank, better_url, saving, distance_km FROM (
    SELECT a.url, b.url AS better_url, a.price - b.price AS saving, n.distance_km,
        row_number() OVER (PARTITION BY a.url ORDER BY b.price, b.url) AS turn
    FROM f a JOIN ({NEAREST_COMPLEXES_SQL}) n ON n.url = a.complex_url
    JOIN f b ON b.complex_url = n.neighbour_url AND b.rooms = a.rooms AND b.area >= a.area AND b.price < a.price
) WHERE turn <= 3
"""

FLAT_MARKET_BY_DAY_SQL = f"""
WITH {PF.flat_fields_cte("ok")},
f AS (SELECT region, url, ppm, fetched_at, page_id, CAST(fetched_at AS DATE) AS day FROM priced WHERE region IS NOT NULL),
known AS (
    SELECT d.region, d.day, f.url, f.ppm, min(f.day) OVER (PARTITION BY d.region, d.day, f.url) AS first_day,
        row_number() OVER (PARTITION BY d.region, d.day, f.url ORDER BY f.fetched_at DESC, f.page_id DESC) AS turn
    FROM (SELECT DISTINCT region, day FROM f) d JOIN f ON f.region = d.region AND f.day <= d.day
)
SELECT region, day, count(*) AS flats, count(*) FILTER (WHERE first_day = day) AS new_flats, count(ppm) AS priced, median(ppm) AS median_ppm
FROM known WHERE turn = 1 GROUP BY region, day
"""

FLAT_PRICE_INDEX_SQL = f"""
WITH {PF.flat_fields_cte("ok")},
f AS (SELECT region, url, total AS price, fetched_at, page_id, CAST(fetched_at AS DATE) AS day FROM priced WHERE region IS NOT NULL),
days AS (SELECT region, day, lag(day) OVER (PARTITION BY region ORDER BY day) AS before FROM (SELECT DISTINCT region, day FROM f)),
known AS (
    SELECT * FROM (
        SELECT d.region, d.day, f.url, f.price, row_number() OVER (PARTITION BY d.region, d.day, f.url ORDER BY f.fetched_at DESC, f.page_id DESC) AS turn
        FROM days d JOIN f ON f.region = d.region AND f.day <= d.day
    ) WHERE turn = 1 AND price > 0
),
moves AS (
    SELECT d.region, d.day, count(b.url) AS matched, count(*) FILTER (WHERE b.price <> a.price) AS changed, coalesce(avg(ln(a.price / b.price)), 0) AS change
    FROM days d LEFT JOIN known a ON a.region = d.region AND a.day = d.day
    LEFT JOIN known b ON b.region = d.region AND b.day = d.before AND b.url = a.url GROUP BY d.region, d.day
)
SELECT region, day, matched, changed, 100 * exp(sum(change) OVER (PARTITION BY region ORDER BY day)) AS price_index FROM moves
"""

DELIVERY_CALENDAR_SQL = f"""
WITH {PF.flat_fields_cte("latest")},
f AS (
    SELECT p.region, j.complex_url,
        regexp_extract(p.deadline[-1], '^[\\s\\x{{a0}}]*([1-4])[\\s\\x{{a0}}]*[Кк][Вв]\\.[\\s\\x{{a0}}]*([0-9]{{4}})[\\s\\x{{a0}}]*$', ['q', 'y']) AS due,
        regexp_extract(p.deadline[1], '^[\\s\\x{{a0}}]*([1-4])[\\s\\x{{a0}}]*[Кк][Вв]\\.[\\s\\x{{a0}}]*([0-9]{{4}})[\\s\\x{{a0}}]*$', ['q', 'y']) AS planned
    FROM priced p JOIN ({PF.FLATS_JOINED_TO_COMPLEXES_SQL}) j USING (url) WHERE p.region IS NOT NULL
),
m AS (SELECT *, coalesce(due.q <> '' AND planned.q <> '' AND due <> planned, false) AS moved FROM f),
e AS (
    SELECT region, due AS slot, 1 AS due, complex_url, CAST(moved AS INTEGER) AS moved_in, 0 AS moved_out FROM m
    UNION ALL SELECT region, planned, 0, NULL, 0, 1 FROM m WHERE moved
)
SELECT region, TRY_CAST(slot.y AS INTEGER) AS year, TRY_CAST(slot.q AS INTEGER) AS quarter, sum(due) AS due, count(DISTINCT complex_url) AS complexes,
    sum(moved_in) AS moved_in, sum(moved_out) AS moved_out
FROM e GROUP BY ALL
"""
