"""Group places into sites: all that can be reached in short steps from one to the next.

Space is cut into cubes so small that everything inside one belongs together. Cubes
are linked if a short enough step leads from a place in one to a place in the other.
To find these steps, each place looks into all blocks of space within its reach. Blocks
are wider than a step, so most places look into one or two. Linked cubes make up a site.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.graphs import components
from recordflow.operators.places import AXES, EARTH_RADIUS_KM, distance_km, in_space
from recordflow.session import saved

#: Shortest step in metres for which cubes can still be numbered in 64 bits.
SHORTEST_STEP = 11

#: Width of a block in which places are compared, in steps.
BLOCK = 4


def _straight(metres: float) -> float:
    """A distance over ground as a straight line through a sphere of radius 1."""
    return 2 * math.sin(metres / 1000 / EARTH_RADIUS_KM / 2)


def _numbered(steps: list[Column], side: float) -> Column:
    """One number for a cube of width ``side``, given its place in the row of cubes on each axis."""
    count = math.ceil(2 / side) + 3
    return reduce(lambda number, step: number * count + step + 1, steps, F.lit(0).cast("long"))


def _cube(metres: float) -> Column:
    """The cube of a place, whose diagonal is just under ``metres``."""
    side = 0.999 * _straight(metres) / math.sqrt(3)
    return _numbered([F.floor((F.col(axis) + 1) / side) for axis in AXES], side)


def _blocks(metres: float, reach: float) -> Column:
    """The blocks of space that lie within ``reach`` of a place."""
    side = BLOCK * _straight(metres)
    ends = [[F.floor((F.col(axis) + 1 + way * reach) / side) for way in ((-1, 1) if reach else (0,))] for axis in AXES]
    return F.array_distinct(F.array(*[_numbered(list(steps), side) for steps in product(*ends)]))


def _links(spots: DataFrame, metres: float) -> DataFrame:
    """Pairs of cubes ``a, b`` with a step of at most ``metres`` between them."""
    spots = in_space(spots)
    looking = spots.select(
        F.explode(_blocks(metres, 1.001 * _straight(metres))).alias("block"),
        F.col("cube").alias("a"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"),
    )
    found = spots.select(F.get(_blocks(metres, 0), F.lit(0)).alias("block"), F.col("cube").alias("b"), "lat", "lon")
    near = distance_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon")) <= metres / 1000
    return looking.join(found, "block").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def group_sites(places: DataFrame, place_id: list[str], metres: float) -> DataFrame:
    """Add ``site``, a struct of the least ``place_id`` among all places of the same site.

    ``places`` have ``lat`` and ``lon`` in degrees; those without a position are left
    out. Two places belong to one site if steps of at most ``metres``, each from place
    to place, lead from one to the other. Repeated positions are compared once.
    """
    if metres < SHORTEST_STEP:
        raise ValueError(f"steps must be at least {SHORTEST_STEP} metres long, not {metres}")
    known = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    known = saved(in_space(known).withColumn("cube", _cube(metres)).drop(*AXES), "places")
    linked = components(_links(known.select("cube", "lat", "lon").distinct(), metres))
    numbered = known.join(linked, F.col("cube") == F.col("node"), "left").withColumn(
        "_site", F.coalesce("component", "cube")
    )
    firsts = numbered.groupBy("_site").agg(F.min(F.struct(*place_id)).alias("site"))
    return numbered.join(firsts, "_site").select(*places.columns, "site")
