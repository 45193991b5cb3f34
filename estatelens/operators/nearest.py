"""The nearest neighbours of points on a sphere, without comparing all pairs.

Points are placed in cubes around the unit sphere, at every size from half the
sphere down to some fifty metres. Cubes have no seam, so the 180th meridian and the
poles need no special care. A point looks for neighbours from the smallest cube of
its own that holds enough others: they bound the distance, and the cubes of twice
that size around it cover the bound. Where points are dense that is a small area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.topk import top_k_per_group

EARTH_RADIUS_KM = 6371.0
#: Times that the largest cube is halved.
LEVELS = 18


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in kilometres between places in degrees."""
    apart = F.abs(lon1 - lon2)
    half_lon = F.sin(F.radians(F.when(apart > 180, 360 - apart).otherwise(apart)) / 2)
    half_lat = F.sin(F.radians(lat1 - lat2) / 2)
    part = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cube(level: Column, shift: tuple[Column, Column, Column] | None = None) -> list[Column]:
    """A place's cube of the given level, or the one some cubes away."""
    own = [F.expr(f"shiftright({axis}, {LEVELS} - level)") for axis in "xyz"]
    moved = [a + s for a, s in zip(own, shift, strict=True)] if shift else own
    return [level.alias("at_level"), *(c.alias(f"at_{axis}") for c, axis in zip(moved, "xyz", strict=True))]


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest other points of each of ``points (id, lat, lon)``, fewer if fewer exist.

    ``lat`` and ``lon`` are degrees, ids are unique. Returns ``id, rank, neighbour,
    distance_km``; ranks go by distance, then by the neighbour's id. Points at one
    place are compared once for all of them, and lend at most ``k + 1`` ids to others.
    """
    lat, lon = F.col("lat"), F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    points = points.select("id", (lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))
    first = top_k_per_group(points, ["lat", "lon"], [F.asc("id")], k + 1)
    cube = lambda axis: F.floor((axis + 1) * (1 << (LEVELS - 1))).cast("int")
    across = F.cos(F.radians("lat"))
    places = (
        first.groupBy("lat", "lon")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select("lat", "lon", "ids", cube(across * F.cos(F.radians("lon"))).alias("x"), cube(across * F.sin(F.radians("lon"))).alias("y"),
                cube(F.sin(F.radians("lat"))).alias("z"))
        .checkpoint()
    )
    at = ["at_level", "at_x", "at_y", "at_z"]
    everywhere = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).select("lat", "lon", "x", "y", "z", "ids", *_cube(F.col("level")))
    full = everywhere.groupBy(*at).agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k).select(*at)
    own = everywhere.join(full, at, "left_semi").groupBy("lat", "lon", "x", "y", "z").agg(F.max("at_level").alias("full"))
    # A cube that holds k others is crossed by less than two of its sides, the size searched around.
    seekers = places.select("lat", "lon", "x", "y", "z").join(own.select("lat", "lon", "full"), ["lat", "lon"], "left").select(
        "lat", "lon", "x", "y", "z", F.greatest(F.coalesce("full", F.lit(0)) - 1, F.lit(0)).alias("level")
    )
    for axis in "xyz":
        seekers = seekers.withColumn(f"d{axis}", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    seekers = seekers.select("lat", "lon", *_cube(F.col("level"), (F.col("dx"), F.col("dy"), F.col("dz"))))
    near = everywhere.select(F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "ids", *at)
    pairs = seekers.join(near, at).select(
        "lat", "lon", great_circle_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_km"), F.explode("ids").alias("neighbour")
    )
    turn = Window.partitionBy("lat", "lon").orderBy("distance_km", "neighbour")
    best = pairs.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= k + 1)
    lists = best.groupBy("lat", "lon").agg(F.array_sort(F.collect_list(F.struct("distance_km", "neighbour"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour"] != F.col("id")), 1, k)
    return points.join(lists, ["lat", "lon"]).select("id", F.posexplode(others).alias("place", "n")).select(
        "id", (F.col("place") + 1).alias("rank"), "n.neighbour", "n.distance_km"
    )
