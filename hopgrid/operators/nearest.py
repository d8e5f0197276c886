"""Nearest places on the sphere, by an index of nested cubes.

Places are points on the unit sphere, so the 180th meridian and the poles are
like anywhere else.  Space is cut into cubes, each of eight smaller ones, of
which only those that hold targets exist.  An origin starts with all of space
and goes down level by level.  The counts of the cubes say within which
distance it must find enough targets, and cubes that lie beyond are dropped.
The few that are left at the last level are searched.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopgrid.session import materialize

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
#: Distances are rounded to a metre; places that tie then must not be dropped.
SLACK = 4e-7
DEEPEST = 20


def usable(lat: Column, lon: Column) -> Column:
    """Whether coordinates are on the globe; missing and NaN ones aren't."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance, to the metre."""
    lat, lon, to_lat, to_lon = map(F.radians, (lat, lon, to_lat, to_lon))
    half = F.sin((to_lat - lat) / 2) ** 2 + F.cos(lat) * F.cos(to_lat) * F.sin((to_lon - lon) / 2) ** 2
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 3)


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a point; ``2 ** level`` cubes lie along each axis."""
    along = [F.least(F.floor((F.col(axis) + 1) * 2.0 ** (level - 1)), F.lit(2**level - 1)) for axis in AXES]
    return reduce(lambda number, part: number * 2**level + part, along)


def nearest_places(origins: DataFrame, targets: DataFrame, n: int = 5) -> DataFrame:
    """``origin_id, rank, target_id, distance_km``: the ``n`` targets nearest to each origin, or all if there are fewer.

    ``origins`` has ``origin_id, lat, lon`` and ``targets`` ``target_id, lat,
    lon``, in degrees; rows with coordinates missing or off the globe take no
    part.  Equal distances, to the metre, are ranked by ``target_id``.  The search is exact.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    on_globe = usable(F.col("lat"), F.col("lon"))
    origins = origins.select("origin_id", F.col("lat").cast("double"), F.col("lon").cast("double")).filter(on_globe)
    # Of many targets at one place, only the first n can be in a list.
    place = Window.partitionBy("lat", "lon").orderBy("target_id")
    targets = targets.select("target_id", F.col("lat").cast("double"), F.col("lon").cast("double")).filter(on_globe)
    targets = materialize(_on_sphere(targets.withColumn("nth", F.row_number().over(place)).filter(F.col("nth") <= n).drop("nth")))
    depth = min(DEEPEST, 1 + math.ceil(math.log(max(targets.count(), 1), 4)))

    left = _on_sphere(origins.select("lat", "lon").distinct()).withColumn("cube", F.lit(0).cast("long"))
    for level in range(1, depth + 1):
        middle = {f"m{axis}": F.avg((F.floor((F.col(axis) + 1) * 2.0 ** (level - 1)) + 0.5) * 2.0 ** (1 - level) - 1) for axis in AXES}
        cubes = targets.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("inner")).agg(
            F.count(F.lit(1)).alias("held"), *(value.alias(name) for name, value in middle.items()))
        # No point of a cube is further from its middle than half its diagonal.
        reach = math.sqrt(3) * 2.0 ** -level + SLACK
        away = F.sqrt(sum((F.col(axis) - F.col(f"m{axis}")) ** 2 for axis in AXES))
        origin = Window.partitionBy("lat", "lon")
        enough = F.sum("held").over(origin.orderBy("away", "inner").rowsBetween(Window.unboundedPreceding, 0)) >= n
        left = left.join(cubes, "cube").withColumn("away", away).withColumn("enough", enough)
        within = F.min(F.when(F.col("enough"), F.col("away"))).over(origin) + reach
        left = left.withColumn("within", within).filter(F.col("within").isNull() | (F.col("away") - reach <= F.col("within"))).select(
            "lat", "lon", *AXES, F.col("inner").alias("cube"))

    found = left.select("lat", "lon", "cube").join(
        targets.select("target_id", F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), _cube(depth).alias("cube")), "cube")
    found = found.withColumn("distance_km", distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")))
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("distance_km", "target_id"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= n)
    return origins.join(best, ["lat", "lon"]).select("origin_id", "rank", "target_id", "distance_km")


def nearest_breweries(addresses: DataFrame, breweries: DataFrame, n: int = 5) -> DataFrame:
    """``address_id, rank, brewery_url, distance_km`` from geocoded ``addresses`` and ``breweries`` without an ``error``."""
    good = F.col("error").isNull()
    return nearest_places(
        addresses.filter(good).select(F.col("address_id").alias("origin_id"), "lat", "lon"),
        breweries.filter(good).select(F.col("url").alias("target_id"), "lat", "lon"), n,
    ).select(F.col("origin_id").alias("address_id"), "rank", F.col("target_id").alias("brewery_url"), "distance_km")
