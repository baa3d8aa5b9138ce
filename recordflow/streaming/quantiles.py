"""Daily percentiles of readings across all vehicles, kept up to date by a stream.

Each micro-batch adds one small sketch per kind of reading and day. Sketches can be
merged, so late readings count on their own day, and neither earlier readings nor
state that grows with them are needed.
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

KEYS = ["qualifier", "day"]

#: Size of a sketch. Ranks are off by about 0.3% at this size, whatever the number of readings.
SKETCH_SIZE = 1000


def daily_sketches(cells: DataFrame) -> DataFrame:
    """Number and sketch of the readings in payload ``cells`` per qualifier and UTC day of ``ts``.

    Values that aren't plain decimals are skipped. Readings without a time share a null day.
    """
    readings = cells.where(F.col("cell_value").rlike(READING)).select(
        "qualifier", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")).alias("day"),
        F.col("cell_value").cast("double").alias("reading"),
    )
    return readings.groupBy(*KEYS).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("reading", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*KEYS).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )


class SketchWriter:
    """``foreachBatch``: add the sketches of a batch's readings to the others."""

    def __init__(self, path: str, family: str):
        self.path = path
        self.family = family

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cells = payload_cells(decode_records(batch), on_error="reject", keep=("ts",))
        cells = cells.where(F.col(REASON).isNull() & (F.col("family") == self.family))
        MergedParts(self.path, _merged).add(daily_sketches(cells), batch_id)


def reading_sketch_stream(spark: SparkSession, topics: list[str], source_path: str | None, path: str, checkpoint: str,
                          trigger: dict, family: str = "driverInfo", bootstrap_servers: str | None = None,
                          **subscription) -> StreamingQuery:
    """Keep daily sketches of the readings of one column family under ``path``.

    ``subscription`` goes to ``topic_stream``: start position, rate limits, broker options.
    """
    stream = topic_stream(spark, topics, bootstrap_servers, source_path, **subscription)
    return (
        stream.writeStream.foreachBatch(SketchWriter(path, family))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def reading_quantiles(spark: SparkSession, path: str, shares: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Per qualifier and day, the number of readings and their quantiles, such as ``p05``."""
    merged = MergedParts(path, _merged).result(spark)
    return merged.select(*KEYS, "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(f"p{round(share * 100):02d}") for share in shares
    ])
