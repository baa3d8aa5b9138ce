"""Hourly statistics of vehicles' numeric readings, kept up to date by a stream.

Each micro-batch adds its own counts, extremes and sums per hour, which are merged
as they pile up. A record therefore counts in its own hour however late it
arrives, without state that a watermark would have to drop, and a replayed batch
replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.context import READING
from recordflow.operators.outcomes import REASON
from recordflow.operators.records import decode_records, payload_cells
from recordflow.sources.topics import topic_stream
from recordflow.streaming.parts import MergedParts

KEYS = ["row_key", "qualifier", "hour"]


def hourly_parts(cells: DataFrame) -> DataFrame:
    """Count, extremes and sum of the readings in payload ``cells`` per key, qualifier and UTC hour of ``ts``.

    Values that aren't plain decimals are skipped. Readings without a time share a null hour.
    """
    seconds = F.unix_seconds("ts")
    readings = cells.where(F.col("cell_value").rlike(READING)).select(
        "row_key", "qualifier", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour"),
        F.col("cell_value").cast("decimal(18,9)").alias("reading"),
    )
    return readings.groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.min("reading").alias("least"), F.max("reading").alias("most"),
        F.sum("reading").cast("decimal(38,9)").alias("total"),
    )


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEYS).agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.sum("total").cast("decimal(38,9)").alias("total"),
    )


class HourlyPartWriter:
    """``foreachBatch``: add the batch's hourly statistics to the others."""

    def __init__(self, path: str, family: str):
        self.path = path
        self.family = family

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cells = payload_cells(decode_records(batch), on_error="reject", keep=("ts",))
        cells = cells.where(F.col(REASON).isNull() & (F.col("family") == self.family))
        MergedParts(self.path, _merged).add(hourly_parts(cells), batch_id)


def hourly_readings_stream(spark: SparkSession, topics: list[str], source_path: str | None, path: str, checkpoint: str,
                           trigger: dict, family: str = "driverInfo", bootstrap_servers: str | None = None,
                           **subscription) -> StreamingQuery:
    """Keep hourly statistics of the readings of one column family under ``path``.

    ``subscription`` goes to ``topic_stream``: start position, rate limits, broker options.
    """
    stream = topic_stream(spark, topics, bootstrap_servers, source_path, **subscription)
    return (
        stream.writeStream.foreachBatch(HourlyPartWriter(path, family))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def hourly_readings(spark: SparkSession, path: str) -> DataFrame:
    """Per key, qualifier and hour: the number of readings, their extremes and their mean."""
    return MergedParts(path, _merged).result(spark).select(
        *KEYS, "n", F.col("least").cast("double").alias("min_value"), F.col("most").cast("double").alias("max_value"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_value"),
    )
