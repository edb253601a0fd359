"""Nearest places within a few metres, as an equi-join on cells of space.

A point on the globe becomes a position in metres from the centre of the
Earth, and space is cut into cubes.  Two points at most ``metres`` apart differ
by no more than that on each axis, so a point looks only into the cubes that
the box around it touches: eight at most.  Poles and the 180th meridian need no
special case, and no point is compared with a place far away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean radius of the Earth in metres.
RADIUS = 6_371_008.8
#: Added to the search box, since positions are rounded to about a nanometre.
ROUNDING = 0.001


def on_globe(lon: Column, lat: Column) -> Column:
    """True for a longitude and latitude that exist; null and NaN do not."""
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def great_circle(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in metres on a sphere; the haversine form stays exact for near points."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(across + along)))


def _position(lon: Column, lat: Column) -> Sequence[Column]:
    around, up = F.radians(lon), F.radians(lat)
    return RADIUS * F.cos(up) * F.cos(around), RADIUS * F.cos(up) * F.sin(around), RADIUS * F.sin(up)


def nearest_within(points: DataFrame, places: DataFrame, metres: float) -> DataFrame:
    """For each distinct point with a place at most ``metres`` away: ``lon``, ``lat``, ``distance_m``, ``place_id``.

    ``points`` has ``lon`` and ``lat``; ``places`` has them too, and ``place_id``.
    Rows that are not on the globe take no part.  Of equally near places the
    one with the smallest id is named.  Repeated coordinates are searched once
    on either side, so a spot that many rows share makes no more pairs.
    """
    side = 4 * metres
    spots = points.where(on_globe(F.col("lon"), F.col("lat"))).select("lon", "lat").distinct()
    around = [
        F.sequence(F.floor((axis - metres - ROUNDING) / side), F.floor((axis + metres + ROUNDING) / side))
        for axis in _position(F.col("lon"), F.col("lat"))
    ]
    for name, cells in zip(("cx", "cy", "cz"), around):
        spots = spots.withColumn(name, cells)
    for name in ("cx", "cy", "cz"):
        spots = spots.withColumn(name, F.explode(name))

    held = places.where(on_globe(F.col("lon"), F.col("lat"))).groupBy(F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"))
    held = held.agg(F.min("place_id").alias("place_id"))
    cell = [F.floor(axis / side).alias(name) for name, axis in zip(("cx", "cy", "cz"), _position(F.col("p_lon"), F.col("p_lat")))]
    pairs = spots.join(held.select("*", *cell), ["cx", "cy", "cz"])
    near = pairs.withColumn("distance_m", great_circle(F.col("lon"), F.col("lat"), F.col("p_lon"), F.col("p_lat")))
    best = near.where(F.col("distance_m") <= metres).groupBy("lon", "lat").agg(F.min(F.struct("distance_m", "place_id")).alias("best"))
    return best.select("lon", "lat", "best.distance_m", "best.place_id")
