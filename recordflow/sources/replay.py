"""Read topics again from a chosen time, for example after a fault.

Every topic partition starts at its first record that is not older than the
chosen time, and delivers everything from there on, late records included. The
time only matters for the first start: a restart continues where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.topics import topic_stream
from recordflow.streaming.storage import path_exists


def start_offsets(records: DataFrame, start: dt.datetime) -> DataFrame:
    """The offset at which each ``topic`` and ``partition`` starts, as ``first_offset``.

    It is the lowest one with a timestamp at or after ``start``, or the one after the
    partition's end if there is none. ``start`` needs a time zone.
    """
    since = F.timestamp_micros(F.lit(_micros(start)))
    first = F.min(F.when(F.col("timestamp") >= since, F.col("offset")))
    return records.groupBy("topic", "partition").agg(
        F.coalesce(first, F.max("offset") + 1).alias("first_offset")
    )


def _micros(moment: dt.datetime) -> int:
    if moment.tzinfo is None:
        raise ValueError("a start time needs a time zone")
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def replay_options(start: dt.datetime, group: str | None = None, options: dict[str, str] | None = None) -> dict[str, str]:
    """Subscription options that let a broker find the start offsets.

    Brokers keep whole milliseconds, so a start between two of them begins at the later.
    """
    found = {
        "startingTimestamp": str(-(-_micros(start) // 1000)),
        "startingOffsetsByTimestampStrategy": "latest",
        **(options or {}),
    }
    return found | ({"kafka.group.id": group} if group else {})


def replay_stream(
    spark: SparkSession,
    topics: list[str],
    start: dt.datetime,
    starts_path: str,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    group: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream of the records of ``topics`` from the time ``start`` on.

    A broker finds the start offsets itself and gets ``group`` as its consumer group. For
    Parquet files in ``path`` they are worked out from the files there at the first
    start and kept in ``starts_path``, which belongs to the query's checkpoint: as long
    as it exists, ``start`` is ignored. A partition that appears later is read whole.
    The limits per trigger change how many micro-batches there are, not their rows.
    """
    if bootstrap_servers:
        return topic_stream(
            spark, topics, bootstrap_servers, max_offsets_per_trigger=max_offsets_per_trigger,
            options=replay_options(start, group, options),
        )
    stream = topic_stream(spark, topics, path=path, max_files_per_trigger=max_files_per_trigger)
    if not path_exists(spark, f"{starts_path}/_SUCCESS"):
        records = spark.read.schema(stream.schema).parquet(path).where(F.col("topic").isin(list(topics)))
        start_offsets(records, start).coalesce(1).write.mode("overwrite").parquet(starts_path)
    starts = spark.read.parquet(starts_path)  # one row per topic partition
    known = stream.join(F.broadcast(starts), ["topic", "partition"], "left")
    return known.where(F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset"))).select(
        *stream.columns
    )
