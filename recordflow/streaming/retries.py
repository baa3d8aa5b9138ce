"""Drop producers' retries from a topic stream before anything is stored.

A producer that gets no answer sends a record again, so the topic holds the same key
and value twice within a short time. What has been kept is the only state: it is stored
by the hour of its timestamp, and each micro-batch reads the hours that its records fall
into. So a retry is found after a restart too, and however far back its timestamp lies.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.sources.topics import topic_stream
from recordflow.streaming.storage import children

COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]
SAME = ["topic", "partition", "key", "value"]
SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"

TIME_LIMIT = dt.timedelta(seconds=10)

HOUR = 3_600_000_000


def _first_sent(limit: int):
    """Go through chains of equal records, each in the order it was sent, and keep those that repeat no kept one.

    Rows come chain by chain, the first of each with ``_nth`` 1. A chain may go on in the next batch of rows.
    """

    def first_sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[int] = []
        for rows in batches:
            chosen = []
            for nth, new, at in zip(rows["_nth"], rows["_new"], rows["_at"]):
                if nth == 1:
                    kept = []
                near = bisect_left(kept, at - limit)
                repeats = near < len(kept) and kept[near] <= at + limit
                chosen.append(bool(new) and not repeats)
                if not new or not repeats:
                    insort(kept, at)
            yield rows.loc[chosen, COLUMNS]

    return first_sent


def drop_retries(records: DataFrame, kept: DataFrame, limit: dt.timedelta = TIME_LIMIT) -> DataFrame:
    """The ``records`` that repeat no kept one, given those ``kept`` from lower offsets.

    A record repeats another of its topic partition if key and value are equal, byte by byte, and
    their timestamps are at most ``limit`` apart. Rows of one position are one record; null only equals
    null. A dropped record makes no other one a retry.

    Equal records, each within ``limit`` of the next, form a chain. Where a whole chain lies within
    ``limit``, all of it repeats its first record. Only longer chains are looked at record by record.
    """
    micros = limit // dt.timedelta(microseconds=1)
    new = records.dropDuplicates(["topic", "partition", "offset"]).select(*COLUMNS, F.lit(1).alias("_new"))
    rows = new.unionByName(kept.select(*COLUMNS, F.lit(0).alias("_new"))).withColumn("_at", F.unix_micros("timestamp"))
    by_time = Window.partitionBy(*SAME).orderBy("_at")
    breaks = (F.col("_at") - F.lag("_at").over(by_time) > micros).cast("int")
    chains = rows.withColumn("_break", breaks).withColumn("_chain", F.coalesce(F.sum("_break").over(by_time), F.lit(0)))
    chain = Window.partitionBy(*SAME, "_chain")
    placed = chains.withColumns({
        "_span": F.max("_at").over(chain) - F.min("_at").over(chain),
        "_nth": F.row_number().over(chain.orderBy("_new", "offset")),
    })
    short = placed.where((F.col("_span") <= micros) & (F.col("_nth") == 1) & (F.col("_new") == 1)).select(*COLUMNS)
    long = placed.where(F.col("_span") > micros).select(*COLUMNS, "_new", "_at", "_chain", "_nth")
    in_order = long.repartition(*SAME, "_chain").sortWithinPartitions(*SAME, "_chain", "_nth")
    return short.unionByName(in_order.mapInPandas(_first_sent(micros), SCHEMA))


class RetryFilter:
    """``foreachBatch``: store the records of a batch that aren't retries."""

    def __init__(self, path: str, limit: dt.timedelta = TIME_LIMIT):
        self.path = path.rstrip("/")
        self.limit = limit

    def _kept(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """What earlier batches kept of the hours that the batch's records could repeat."""
        spark, at = batch.sparkSession, F.unix_micros("timestamp")
        limit = self.limit // dt.timedelta(microseconds=1)
        near = F.explode(F.sequence(F.floor((at - limit) / HOUR), F.floor((at + limit) / HOUR)))
        wanted = {f"hour={row['hour']}" for row in batch.select(near.alias("hour")).distinct().collect()}
        folders = [f"{self.path}/{name}" for name in children(spark, self.path, "hour=") if name in wanted]
        if not folders:
            return spark.createDataFrame([], SCHEMA)
        stored = spark.read.schema(f"{SCHEMA}, hour BIGINT, batch_id BIGINT").option("basePath", self.path)
        return stored.parquet(*folders).where(F.col("batch_id") < batch_id).select(*COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = drop_retries(batch, self._kept(batch, batch_id), self.limit)
            hour = F.floor(F.unix_micros("timestamp") / HOUR)
            (
                new.withColumns({"hour": hour, "batch_id": F.lit(batch_id).cast("long")})
                .repartition("hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("hour", "batch_id").parquet(self.path)
            )
        finally:
            batch.unpersist()


def retry_free_stream(spark: SparkSession, topics: list[str], source_path: str | None, path: str, checkpoint: str,
                      trigger: dict, limit: dt.timedelta = TIME_LIMIT, bootstrap_servers: str | None = None,
                      **subscription) -> StreamingQuery:
    """Store the records of ``topics`` without retries under ``path``.

    Each topic partition must arrive in offset order, as a broker delivers it. ``subscription`` goes to
    ``topic_stream``: start position, rate limits, broker options.
    """
    stream = topic_stream(spark, topics, bootstrap_servers, source_path, **subscription)
    return (
        stream.writeStream.foreachBatch(RetryFilter(path, limit))
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def retry_free_records(spark: SparkSession, path: str) -> DataFrame:
    """All records kept so far: position, timestamp, and key and value as bytes."""
    return spark.read.schema(f"{SCHEMA}, hour BIGINT, batch_id BIGINT").parquet(path).select(*COLUMNS)
