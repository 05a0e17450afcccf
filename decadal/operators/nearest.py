"""Find the nearest of many places for many points on the globe, without comparing every point with every place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decadal.config import shared_dir
from decadal.operators.joins import bounded_broadcast

EARTH_METRES = 6_371_000
# Distances within which the first round may look, as shares of the earth's radius: 1.6 to 50 km.
FIRST_REACHES = [2.0**-step for step in range(12, 6, -1)]
# How much further each round looks than the one before.
GROWTH = 4
# Side of a cube, in reaches. In wider cubes places are copied less, but more points meet in one task.
SIDE = 2
# How many places may lie in the cube of a place, on average, where the first round looks.
CROWD = 8

_XYZ = ("_x", "_y", "_z")
_CUBE = ("_cx", "_cy", "_cz")


def on_globe(rows: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add the place of ``lat`` and ``lon`` on a sphere of radius 1, and leave out rows that have none."""
    north, east = F.radians(lat), F.radians(lon)
    rows = rows.withColumns(dict(zip(_XYZ, (F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)))))
    return rows.where(F.col("_x").isNotNull() & ~F.isnan("_x") & ~F.isnan("_z"))


def _cubes(shift: int = 0) -> list[Column]:
    """The cube around each row, or around where it would be if moved by ``shift`` reaches."""
    return [F.floor((F.col(at) / F.col("_reach") + shift) / SIDE) for at in _XYZ]


def _in_reach(places: DataFrame) -> DataFrame:
    """Every place once for each of the 8 cubes that may hold points within its reach."""
    for cube, first, last in zip(_CUBE, _cubes(-1), _cubes(1)):
        places = places.withColumn(cube, F.explode(F.sequence(first, last)))
    return places


def _first_reach(places: DataFrame, group: str) -> DataFrame:
    """How far to look first in each group: as far as its places are not too crowded."""
    tried = places.withColumn("_reach", F.explode(F.array(*[F.lit(reach) for reach in FIRST_REACHES])))
    cubes = tried.withColumns(dict(zip(_CUBE, _cubes()))).groupBy(group, "_reach", *_CUBE).count()
    crowd = F.sum(F.col("count") * F.col("count")) / F.sum("count")
    reaches = cubes.groupBy(group, "_reach").agg(crowd.alias("crowd"))
    widest = F.max(F.when(F.col("crowd") <= CROWD, F.col("_reach")))
    return reaches.groupBy(group).agg(F.coalesce(widest, F.lit(FIRST_REACHES[0])).alias("_reach"))


def _compared(points: DataFrame, places: DataFrame, group: str, place: str, sums: Sequence[str]) -> DataFrame:
    """Each of ``points`` with the ``best`` place in reach, or null if there is none."""
    places = _in_reach(places).select(place, *[F.col(c).alias("_to" + c) for c in (group, *_CUBE, *_XYZ)])
    same_cube = [F.col(c) == F.col("_to" + c) for c in (group, *_CUBE)]
    apart = [F.col(c) - F.col("_to" + c) for c in _XYZ]
    in_reach = sum((by * by for by in apart), F.lit(0.0)) <= F.col("_reach") * F.col("_reach")
    pairs = points.withColumns(dict(zip(_CUBE, _cubes()))).join(places, [*same_cube, in_reach], "left")
    chord = F.sqrt(sum((F.pow(by, 2) for by in apart), F.lit(0.0)))
    metres = F.round(2 * EARTH_METRES * F.asin(F.least(chord / 2, F.lit(1.0)))).cast("long")
    best = F.min(F.when(F.col(place).isNotNull(), F.struct(metres.alias("metres"), F.col(place))))
    return pairs.groupBy(group, "lat", "lon", *_XYZ, "_reach", *sums).agg(best.alias("best"))


def nearest_places(points: DataFrame, places: DataFrame, group: str = "stusab", place: str = "lrn", sums: Sequence[str] = ()) -> DataFrame:
    """The nearest of ``places`` in its own ``group`` for each of ``points``.

    Both have ``group``, ``lat`` and ``lon``, and ``places`` a ``place`` number.
    Returns ``(group, lat, lon, *sums, place, metres)``, one row for each different
    point, with the columns ``sums`` of ``points`` added up. Distances are great
    circles in whole metres; the lowest number wins a tie. Points without
    coordinates or without places in their group are left out.

    Space is cut into cubes, and a point is compared with the places that may be
    in reach of its cube. Once it has found one in reach, no place out of reach can
    be nearer. The few points left go on with a wider reach, for eight rounds at
    most. The closer the places of a group lie, the less far its first round looks,
    so that most points are settled by it. Points and places in
    one spot are one row each, so a spot that many rows share is no hot key.
    """
    shared_dir(points.sparkSession)
    spot = [group, "lat", "lon"]
    places = on_globe(places.groupBy(*spot).agg(F.min(place).alias(place))).checkpoint()
    # a row for each group
    reaches = bounded_broadcast(_first_reach(places, group))
    places = places.join(reaches, group)
    points = points.groupBy(*spot).agg(*[F.sum(c).alias(c) for c in sums]) if sums else points.select(*spot).distinct()
    left = on_globe(points).join(reaches, group)
    further = {"_reach": F.col("_reach") * GROWTH}
    found = []
    while not found or not left.isEmpty():
        tried = _compared(left, places, group, place, sums).checkpoint()
        # two metres more, so that no place outside is as near after rounding
        settled = F.coalesce(F.col("best.metres") + 2 <= F.col("_reach") * EARTH_METRES, F.lit(False))
        found.append(tried.where(settled).select(*spot, *sums, f"best.{place}", "best.metres"))
        left = tried.where(~settled).drop("best").withColumns(further)
        places = places.withColumns(further)
    return reduce(DataFrame.union, found)
