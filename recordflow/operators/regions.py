"""Regions: a cell table cut by row key into pieces of even size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.cells import COORDINATE
from recordflow.session import saved


def region_starts(cells: DataFrame, most: int) -> list[str]:
    """The first row key of each region, in order, for at most ``most`` regions.

    A region ends with the row key that fills it up, so without the cells of its last
    key it holds less than ``1 / most`` of all. Row keys are counted first, then added
    up within ranges and over the ranges; only the first keys reach the driver.
    """
    counts = cells.groupBy("row_key").agg(F.count("*").alias("n")).repartitionByRange("row_key")
    counts = saved(counts.withColumn("range", F.spark_partition_id()), "row-key-counts")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = counts.groupBy("range").agg(F.sum("n").alias("_n")).select(  # one row per task
        "range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ranges"), F.sum("_n").over(every).alias("_all")
    )
    within = Window.partitionBy("range").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_ranges") + F.coalesce(F.sum("n").over(within), F.lit(0))
    placed = counts.join(F.broadcast(ranges), "range").withColumn("_before", before)
    starts = placed.groupBy(F.expr(f"_before * {int(most)} div _all")).agg(F.min("row_key").alias("start"))
    return sorted((row["start"] for row in starts.collect()), key=lambda key: key.encode("utf-8"))


def region_of(row_key: Column, starts: list[str]) -> Column:
    """The number of the region that holds a row key, from 1."""
    known = F.array(*[F.lit(start) for start in starts]).cast("array<string>")
    return F.size(F.filter(known, lambda start: start <= row_key))


def in_regions(cells: DataFrame, starts: list[str]) -> DataFrame:
    """Add each cell's ``region`` and its ``position`` there: by coordinate, newest version first."""
    order = Window.partitionBy("region").orderBy(*COORDINATE, F.desc("version"))
    return cells.withColumn("region", region_of(F.col("row_key"), starts)).withColumn(
        "position", F.row_number().over(order).cast("long")
    )
