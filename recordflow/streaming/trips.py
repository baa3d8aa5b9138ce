"""Vehicles' trips, kept up to date by a stream.

A trip is a period in which a vehicle reports without a long break. Each
micro-batch adds the trips that its own records form. Merging joins trips that lie
close enough together, whichever batch they came from, so a late record counts at
its own time and may close the gap between two trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.context import SPEED
from recordflow.operators.outcomes import REASON
from recordflow.operators.records import decode_records, payload_cells
from recordflow.sources.topics import topic_stream
from recordflow.streaming.parts import MergedParts

#: Records of a vehicle this far apart or farther belong to different trips.
LONGEST_BREAK = dt.timedelta(minutes=30)


def _combined(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy("row_key", *keys).agg(
        F.min("trip_start").alias("trip_start"), F.max("trip_end").alias("trip_end"),
        F.sum("n_records").alias("n_records"), F.max("max_speed").alias("max_speed"),
    )


def join_trips(parts: DataFrame, longest_break: dt.timedelta = LONGEST_BREAK) -> DataFrame:
    """Join parts of trips of one vehicle that lie less than ``longest_break`` apart.

    ``parts`` has ``row_key, trip_start, trip_end, n_records, max_speed``.
    """
    apart = longest_break // dt.timedelta(microseconds=1)
    # Parts that start within the same stretch of that length belong together anyway,
    # so tasks combine them before the shuffle, and few rows of a busy vehicle remain.
    stretch = F.floor(F.unix_micros("trip_start") / apart)
    fewer = _combined(parts.withColumn("_stretch", stretch), "_stretch")
    order = Window.partitionBy("row_key").orderBy("trip_start")
    reached = F.max(F.unix_micros("trip_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("trip_start") - F.col("_reached") >= apart, F.lit(True))
    numbered = fewer.withColumn("_reached", reached).withColumn("_trip", F.sum(starts.cast("int")).over(order))
    return _combined(numbered, "_trip").drop("_trip")


def reported_trips(cells: DataFrame, longest_break: dt.timedelta = LONGEST_BREAK) -> DataFrame:
    """The trips that payload ``cells`` with their time ``ts`` form.

    Every cell is a record of its vehicle, repeated ones each time. ``max_speed`` is the greatest
    speed that is a plain number, or null. Cells without a time are skipped.
    """
    is_speed = (F.col("family") == "driverInfo") & (F.col("qualifier") == "speed") & F.col("cell_value").rlike(SPEED)
    records = cells.where(F.col("ts").isNotNull()).select(
        "row_key", F.col("ts").alias("trip_start"), F.col("ts").alias("trip_end"),
        F.lit(1).cast("long").alias("n_records"), F.when(is_speed, F.col("cell_value").cast("double")).alias("max_speed"),
    )
    return join_trips(records, longest_break)


class TripWriter:
    """``foreachBatch``: add the trips of a batch to the others."""

    def __init__(self, path: str, longest_break: dt.timedelta = LONGEST_BREAK):
        self.trips = MergedParts(path, lambda parts: join_trips(parts, longest_break))
        self.longest_break = longest_break

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cells = payload_cells(decode_records(batch), on_error="reject", keep=("ts",)).where(F.col(REASON).isNull())
        self.trips.add(reported_trips(cells, self.longest_break), batch_id)


def trip_stream(spark: SparkSession, topics: list[str], source_path: str | None, path: str, checkpoint: str,
                trigger: dict, longest_break: dt.timedelta = LONGEST_BREAK, bootstrap_servers: str | None = None,
                **subscription) -> StreamingQuery:
    """Keep the trips of all vehicles that report to ``topics`` under ``path``.

    ``subscription`` goes to ``topic_stream``: start position, rate limits, broker options.
    """
    stream = topic_stream(spark, topics, bootstrap_servers, source_path, **subscription)
    return (
        stream.writeStream.foreachBatch(TripWriter(path, longest_break))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def vehicle_trips(spark: SparkSession, path: str, longest_break: dt.timedelta = LONGEST_BREAK) -> DataFrame:
    """All trips so far: ``row_key, trip_start, trip_end, n_records, max_speed``."""
    return TripWriter(path, longest_break).trips.result(spark)
