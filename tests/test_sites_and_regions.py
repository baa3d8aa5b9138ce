"""Facilities grouped into sites, and cell tables cut into regions."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators import sites
from recordflow.operators.regions import in_regions, region_starts
from recordflow.operators.sites import group_sites
from recordflow.plans.cells import load_regions


def metres_between(a, b) -> float:
    (lat, lon), (other_lat, other_lon) = ([math.radians(x) for x in place] for place in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(half, 1.0)))


def test_sites_equal_comparing_all_places(spark):
    pick = random.Random(5)
    centres = [(90.0, 0.0), (-89.9999, 10.0), (12.0, 180.0), (0.0, 0.0), (37.5, 127.0)]
    places = {}
    for number in range(200):  # scattered over up to 400 m, across the pole and the 180th meridian too
        lat, lon = centres[number % 5]
        lat += pick.uniform(-0.0018, 0.0018)
        lon += pick.uniform(-0.0018, 0.0018) if abs(lat) < 80 else pick.uniform(-180, 180)
        lat, lon = (180 - lat if lat > 90 else lat), (lon - 360 if lon > 180 else lon)
        places[number] = (lat, lon)
    places |= {200: places[0], 201: places[0]}  # listed again
    site = {number: number for number in places}
    for _ in places:
        least = {a: min(site[b] for b in places if metres_between(places[a], places[b]) <= 50) for a in places}
        if least == site:
            break
        site = least
    rows = [(number, *place) for number, place in places.items()] + [(300, None, 1.0), (301, 1.0, None)]
    table = spark.createDataFrame(rows, "id int, lat double, lon double")
    got = {row.id: row.site.id for row in group_sites(table, ["id"], 50).collect()}
    assert got == site
    assert 10 < len(set(site.values())) < 190


def test_sites_of_no_places_and_of_steps_too_short(spark):
    none = spark.createDataFrame([], "id int, lat double, lon double")
    assert group_sites(none, ["id"], 50).collect() == []
    with pytest.raises(ValueError):
        group_sites(none, ["id"], 1)


CELL = "row_key string, family string, qualifier string, version long, value string"


def test_regions_are_even_but_for_their_last_row_key(spark):
    pick = random.Random(3)
    keys = [f"{pick.choice(['a', 'Z', 'é', '가', chr(0x1F600)])}{pick.randrange(400)}" for _ in range(2000)] + ["m"] * 1000
    cells = spark.createDataFrame([(key, "f", "q", i, "v") for i, key in enumerate(keys)], CELL)
    starts = region_starts(cells, 10)
    assert starts == sorted(starts, key=str.encode) and starts[0] == min(keys, key=str.encode)
    regions: dict[int, Counter] = {}
    for row in in_regions(cells, starts).collect():
        regions.setdefault(row.region, Counter())[row.row_key] += 1
    assert sorted(regions) == list(range(1, len(starts) + 1))
    for number, held in regions.items():
        last = max(held, key=str.encode)
        assert held.total() - held[last] <= len(keys) / 10
        assert min(held, key=str.encode) == starts[number - 1]


def test_loaded_regions_keep_splits_and_rejected_cells(spark, scratch):
    rows = [("b", "f", "q", 1, "x"), ("b", "f", "q", 1, "y"), ("b", "f", "q", 2, "x"), ("a", "f", "q", 1, "x"),
            ("a", "f", "q", 1, "x"), ("a", "other", "q", 1, "x"), (None, "f", "q", 1, "x")]
    families = spark.createDataFrame([("t", "f", 3), ("t", "f", 3), ("u", "other", 1)], "table_name string, family string, max_versions int")
    loaded = load_regions(spark.createDataFrame(rows, CELL), families, "t", 3, scratch)
    got = [tuple(row) for row in loaded.select("region", "position", "row_key", "version", "cell_value").orderBy("region", "position").collect()]
    assert got == [(1, 1, "a", 1, "x"), (2, 1, "b", 2, "x"), (2, 2, "b", 1, "y")]
    splits = {row.region: row.first_row_key for row in spark.read.parquet(f"{scratch}/splits").collect()}
    assert splits == {1: "a", 2: "b"}
    reasons = Counter(row.reason for row in spark.read.parquet(f"{scratch}/diverted").collect())
    assert reasons == {None: 5, "undeclared_family": 1, "no_row_key": 1}
    files = [row.file for row in loaded.selectExpr("input_file_name() AS file").distinct().collect()]
    assert len(files) == 2


def test_a_table_without_cells_has_no_regions(spark, scratch):
    families = spark.createDataFrame([("t", "f", 3)], "table_name string, family string, max_versions int")
    assert load_regions(spark.createDataFrame([], CELL), families, "t", 3, scratch).collect() == []


def test_a_place_looks_into_few_blocks(spark):
    rows = [(i, 33 + i % 50 * 0.0137, 126 + i // 50 * 0.0171) for i in range(1000)]
    places = sites.in_space(spark.createDataFrame(rows, "id int, lat double, lon double"))
    blocks = places.select(F.size(sites._blocks(50, sites._straight(50))).alias("n")).agg(F.min("n"), F.avg("n"), F.max("n"))
    least, mean, most = blocks.first()
    assert least == 1 and mean < 4 and most <= 8
