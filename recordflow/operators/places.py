"""The nearest of many places for each of many points on a sphere.

Positions become points in space, where nearness is the same as on the sphere,
and neither poles nor the 180th meridian need a rule of their own. Space is cut
into cubes, these into smaller ones, and so on. The search goes from large to
small cubes: of those it reaches, it keeps the ones that can hold a nearer place
than the worst case of another, or than one known from the start. So a point meets
a few cubes per level, however far the nearest place is and however crowded its
surroundings are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

#: How often the sides of cubes are halved at each level, from 64 cubes to ones about 0.8 km wide.
HALVINGS = (2, 5, 8, 11, 14)

#: Squared distances within this of each other count as equal until the final comparison.
SLACK = 1e-13

AXES = ("x", "y", "z")

_DECIMAL = r"\A-?[0-9]{1,3}(\.[0-9]{1,9})?\z"


def coordinate(text: Column | str, most: int) -> Column:
    """A plain decimal of at most ``most`` either way as a number, else null."""
    c = F.col(text) if isinstance(text, str) else text
    number = F.when(c.rlike(_DECIMAL), c.cast("double"))
    return F.when(F.abs(number) <= most, number)


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def in_space(df: DataFrame) -> DataFrame:
    """Add each position's point on a sphere of radius 1: ``x``, ``y`` and ``z``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(halvings: int) -> Column:
    """The number of the cube that holds a place."""
    side = 1 << halvings
    steps = [F.least(F.floor((F.col(axis) + 1) / 2 * side), F.lit(side - 1)) for axis in AXES]
    return reduce(lambda number, step: number * side + step, steps)


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _within_reach(points: DataFrame, spots: DataFrame) -> DataFrame:
    """Add ``_known`` to points: the squared distance of some place near by, null if none shares a cube with them.

    One place stands for each cube, and a point looks at those of the large and small cubes that it lies in.
    """
    def in_cubes(df: DataFrame) -> DataFrame:
        cubes = [F.struct(F.lit(halvings).alias("halvings"), _cube(halvings).alias("cube")) for halvings in HALVINGS]
        return df.withColumn("_in", F.explode(F.array(*cubes)))

    some = in_cubes(spots).groupBy("_in").agg(*[F.min_by(axis, "_place").alias(f"_{axis}") for axis in AXES])
    away = _total([(F.col(axis) - F.col(f"_{axis}")) * (F.col(axis) - F.col(f"_{axis}")) for axis in AXES])
    return in_cubes(points).join(some, "_in", "left").groupBy("lat", "lon", *AXES).agg(F.min(away).alias("_known"))


def _nearest_cubes(reached: DataFrame) -> DataFrame:
    """Drop cubes whose every place is farther than some place known or in another cube of the same point."""
    low = [F.greatest(F.col(f"{a}_low") - F.col(a), F.col(a) - F.col(f"{a}_high"), F.lit(0.0)) for a in AXES]
    high = [F.greatest(F.abs(F.col(a) - F.col(f"{a}_low")), F.abs(F.col(a) - F.col(f"{a}_high"))) for a in AXES]
    bounded = reached.withColumns({"_least": _total([d * d for d in low]), "_most": _total([d * d for d in high])})
    bounded = bounded.where(F.col("_known").isNull() | (F.col("_least") <= F.col("_known") + SLACK))
    reach = F.min("_most").over(Window.partitionBy("lat", "lon"))
    return bounded.withColumn("_reach", reach).where(F.col("_least") <= F.col("_reach") + SLACK).select(
        "lat", "lon", *AXES, "_known", "cube"
    )


def nearest_places(points: DataFrame, places: DataFrame, place_id: str) -> DataFrame:
    """For each row of ``points``, the nearest row of ``places``: its id and ``distance_km``.

    Both have ``lat`` and ``lon`` in degrees. Rows of ``places`` without a position don't
    count; of equally near ones the least ``place_id`` is taken. Rows of ``points``
    without a position, or all if there are no places, get nulls. Points and places of
    one position are compared once, so a crowded position isn't more work.
    """
    known = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    spots = in_space(
        known.groupBy(F.col("lat").alias("lat"), F.col("lon").alias("lon")).agg(F.min(place_id).alias("_place"))
    )
    open_points = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((1 << 3 * HALVINGS[0]) - 1).cast("long")))
    reached = _within_reach(in_space(open_points.select("lat", "lon").distinct()), spots).withColumn("cube", every)
    above = _cube(HALVINGS[0])
    for halvings in HALVINGS:
        extent = [f(axis).alias(f"{axis}_{end}") for axis in AXES for f, end in ((F.min, "low"), (F.max, "high"))]
        cubes = spots.groupBy(above.alias("_above"), _cube(halvings).alias("_inner")).agg(*extent)
        joined = reached.join(cubes, F.col("cube") == F.col("_above")).withColumn("cube", F.col("_inner"))
        reached, above = _nearest_cubes(joined), _cube(halvings)
    targets = spots.select(
        above.alias("_above"), "_place", F.col("lat").alias("_lat"), F.col("lon").alias("_lon")
    )
    away = distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    found = reached.join(targets, F.col("cube") == F.col("_above")).groupBy(
        F.col("lat").alias("_from_lat"), F.col("lon").alias("_from_lon")
    ).agg(F.min(F.struct(away.alias("km"), "_place")).alias("_best"))
    same = (F.col("lat") == F.col("_from_lat")) & (F.col("lon") == F.col("_from_lon"))
    return points.join(found, same, "left").select(
        *points.columns, F.col("_best._place").alias(place_id), F.col("_best.km").alias("distance_km")
    )
