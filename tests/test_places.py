"""Nearest places against comparing every pair, with positions made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from recordflow.operators.places import _nearest_cubes, _within_reach, in_space, nearest_places

SCHEMA = "id long, lat double, lon double"


def away(a, b):
    half = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(
        math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


@pytest.fixture(scope="module")
def positions():
    """Points all over the sphere; places crowd in two towns, at the poles and at 180 degrees."""
    pick = random.Random(4)
    points = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(120)]
    points += [(90.0, 0.0), (90.0, 77.0), (-90.0, -180.0), (0.0, 180.0), (0.0, -180.0), (89.99, 12.0), (37.5, 127.0)]
    points += points[:3] * 2
    places = [(37.5 + pick.gauss(0, 0.05), 127 + pick.gauss(0, 0.05)) for _ in range(300)]
    places += [(-33.9 + pick.gauss(0, 0.2), -70 + pick.gauss(0, 0.2)) for _ in range(100)]
    places += [(89.9, 170.0), (89.9, -10.0), (-89.0, 30.0), (0.1, 179.99), (0.1, -179.99), (-0.1, 179.99), (0.0, -179.0)]
    places += places[:20] + places[-7:]
    return points, places


@pytest.mark.parametrize("kept", [1000, 3, 1, 0])
def test_nearest_equals_comparing_all(spark, positions, kept):
    points, places = positions[0], positions[1][-kept:] if kept else []
    known = [(i, *place) for i, place in enumerate(places)]
    got = nearest_places(
        spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(999, None, 5.0)], SCHEMA),
        spark.createDataFrame([(i, lat, lon) for i, lat, lon in known] + [(-5, 1.0, None)], SCHEMA)
        .withColumnRenamed("id", "place"), "place",
    )
    rows = {r.id: r for r in got.collect()}
    assert len(rows) == len(points) + 1 and rows[999].place is None
    for i, point in enumerate(points):
        if not known:
            assert rows[i].place is None and rows[i].distance_km is None
            continue
        best = min(away(point, place[1:]) for place in known)
        assert rows[i].distance_km == pytest.approx(best, abs=1e-6)
        near = [place[0] for place in known if away(point, place[1:]) <= best + 1e-6]
        assert rows[i].place in near
        same = [place[0] for place in known if place[1:] == known[rows[i].place][1:]]
        assert rows[i].place == min(same)


def test_no_pair_of_all_rows_is_formed(spark, positions):
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(positions[0])], SCHEMA)
    plan = nearest_places(points, points.withColumnRenamed("id", "place"), "place")._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_a_known_place_rules_out_cubes_farther_away(spark):
    towns = [(i, 37.5 + i * 1e-4, 127.0) for i in range(40)] + [(100 + i, 35.1, 129.0 + i * 1e-4) for i in range(40)]
    spots = in_space(spark.createDataFrame(towns, SCHEMA)).withColumnRenamed("id", "_place")
    points = in_space(spark.createDataFrame([(37.5001, 127.0), (-20.0, 10.0)], "lat double, lon double"))
    known = {row.lat: row["_known"] for row in _within_reach(points, spots).collect()}
    assert known[-20.0] is None and known[37.5001] < 1e-6

    far = {f"{axis}_{end}": F.col(axis) + 0.1 for axis in "xyz" for end in ("low", "high")}
    reached = _within_reach(points, spots).withColumns(far | {"cube": F.lit(7)})
    assert [row.lat for row in _nearest_cubes(reached).collect()] == [-20.0]
