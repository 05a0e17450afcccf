"""Nearest places against comparing every point with every place; the points are made up."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from decadal.operators.nearest import FIRST_REACHES, _first_reach, _in_reach, nearest_places, on_globe


def metres(a, b):
    """Great-circle distance by the haversine formula, on a sphere of radius 6,371 km."""
    north, south = math.radians(a[0]), math.radians(b[0])
    half = math.sin((south - north) / 2) ** 2 + math.cos(north) * math.cos(south) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))))


def table(spark, rows, number):
    return spark.createDataFrame(rows, f"stusab string, lat double, lon double, {number} long")


def test_nearest_equals_comparing_all(spark):
    draw = random.Random(3)

    def somewhere(area):
        if area == "dense":
            return 40 + draw.randrange(60) / 1000, -75 + draw.randrange(60) / 1000
        if area == "date line":
            return 52 + draw.random(), draw.choice((-179.9, 179.9)) + draw.uniform(-0.3, 0.3) % 0.1
        return draw.uniform(-90, 90), draw.uniform(-180, 180)

    places = [(area, *somewhere(area), i) for area in ("dense", "date line", "anywhere") for i in range(60)]
    places += [("dense", *places[5][1:3], 900), ("one", 0.0, 0.0, 7), ("no points", 1.0, 1.0, 1), ("dense", None, 1.0, 2), ("dense", math.nan, 1.0, 3)]
    points = [(area, *somewhere(area), 0) for area in ("dense", "date line", "anywhere", "no places") for _ in range(200)]
    points += [("one", 0.0, 180.0, 0), ("one", 0.0, 0.0, 0), ("dense", -40.0, 105.0, 0), ("dense", 1.0, None, 0), *points[:50]]
    found = nearest_places(table(spark, points, "n"), table(spark, places, "lrn")).collect()

    want = {}
    for area, lat, lon, _ in points:
        own = [(metres((lat, lon), p[1:3]), p[3]) for p in places if p[0] == area and p[1] is not None and p[1] == p[1] and lon is not None]
        if own:
            want[area, lat, lon] = min(own)
    assert len(found) == len(want)
    assert {(r.stusab, r.lat, r.lon): (r.metres, r.lrn) for r in found} == want


def test_no_points_or_no_places(spark):
    some = [("a", 1.0, 2.0, 3)]
    assert nearest_places(table(spark, [], "n"), table(spark, some, "lrn")).collect() == []
    assert nearest_places(table(spark, some, "n"), table(spark, [], "lrn")).collect() == []


def test_columns_of_one_spot_are_added_up(spark):
    points = [("a", 1.0, 2.0, 5), ("a", 1.0, 2.0, None), ("a", 1.0, 2.0, 6), ("a", 3.0, 2.0, None), ("b", 1.0, 2.0, 1), (None, 1.0, 2.0, 1)]
    places = [("a", 1.0, 2.5, 7), ("a", 1.0, 1.5, 4), (None, 1.0, 2.0, 9)]
    found = nearest_places(table(spark, points, "people"), table(spark, places, "lrn"), sums=["people"])
    assert sorted((r.stusab, r.lat, r.people, r.lrn) for r in found.collect()) == [("a", 1.0, 11, 4), ("a", 3.0, None, 4)]


def test_a_place_is_sent_to_eight_cubes(spark):
    rows = on_globe(table(spark, [("a", 1.0, 2.0, 3)], "lrn")).withColumn("_reach", F.lit(FIRST_REACHES[0]))
    assert _in_reach(rows).count() == 8


def test_first_reach_follows_how_close_places_lie(spark):
    near = [("near", 40 + i / 1000, -75 + j / 1000, i) for i in range(20) for j in range(20)]
    far = [("far", 30.0 + i, -100.0 + j, i) for i in range(10) for j in range(10)]
    found = dict(_first_reach(on_globe(table(spark, near + far, "lrn")), "stusab").collect())
    assert found == {"near": FIRST_REACHES[0], "far": FIRST_REACHES[-1]}
