"""The cheapest offers that are at least as large, among those of neighbouring places.

Offers and wishes are first reduced to the distinct areas of a place, so the work on
one place grows with the areas that occur there and not with its number of offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.topk import top_k_per_group

PLACE = ["place", "rooms", "area"]


def _cheapest_from(offers: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Add to ``asked (place, rooms, area)`` its ``k`` cheapest ``offers`` of that area or more.

    One pass from the largest area down keeps the cheapest offer so far. Whichever of it
    and the next offer is dearer goes on to a second pass, which so keeps the second
    cheapest, and likewise up to ``k``. All passes share one order.
    """
    rows = offers.select(*PLACE, F.struct("price", "url").alias("offer_1")).unionByName(asked, allowMissingColumns=True)
    order = Window.partitionBy("place", "rooms").orderBy(F.desc("area"), F.asc_nulls_last("offer_1"))
    rows = rows.withColumn("wish", F.col("offer_1").isNull())
    for n in range(1, k + 1):
        offer = F.col(f"offer_{n}")
        rows = rows.withColumns({
            f"best_{n}": F.min(offer).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "before": F.min(offer).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        }).withColumn(f"offer_{n + 1}", F.when(offer.isNotNull() & F.col("before").isNotNull(), F.greatest(offer, "before")))
    return rows.where("wish").select(*PLACE, F.array_compact(F.array(*[f"best_{n}" for n in range(1, k + 1)])).alias("offers"))


def better_offers(offers: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The ``k`` cheapest better offers in neighbouring places for each of ``offers``.

    ``offers (url, place, rooms, area, price)`` have unique urls and no NULL;
    ``near (place, neighbour, distance_km)`` names the neighbours of a place. An offer is
    better if it has the same rooms, at least the same area and a lower price. Returns
    ``url, rank, better_url, saving, distance_km``, ranked by price, then by url.
    """
    wishes = offers.select(*PLACE).distinct().join(near, "place").withColumnsRenamed({"place": "from", "neighbour": "place"})
    first = top_k_per_group(offers, PLACE, [F.asc("price"), F.asc("url")], k)
    found = _cheapest_from(first, wishes.select(*PLACE).distinct(), k)
    each = wishes.join(found, PLACE).select(F.col("from").alias("place"), "rooms", "area", "distance_km", F.explode("offers").alias("o"))
    lists = each.groupBy(*PLACE).agg(F.array_sort(F.collect_list(F.struct("o.price", "o.url", "distance_km"))).alias("offers"))
    # The cheapest are the same for all offers of an area; a lower price only shortens the list.
    better = F.filter(F.slice("offers", 1, k), lambda o: o["price"] < F.col("price"))
    return offers.join(lists, PLACE).select("url", "price", F.posexplode(better).alias("at", "o")).select(
        "url", (F.col("at") + 1).alias("rank"), F.col("o.url").alias("better_url"), (F.col("price") - F.col("o.price")).alias("saving"), "o.distance_km"
    )
