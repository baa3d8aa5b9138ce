"""A stream of file-system change events, one per changed path.

A storage system's own change feed is not available to Spark, so the
events are derived from directory listings as they are taken: each
listing (``snapshot_id, taken_at, path, length, mtime``) lands as files in
a folder, a file stream picks them up, and every micro-batch compares the
listings that it adds to with the ones before them. Each changed path gives
one event whose type is ``CREATE``, ``UNLINK``, ``APPEND``, ``TRUNCATE`` or
``METADATA`` (see ``recordflow.operators.changes``); a rename is an
``UNLINK`` plus a ``CREATE``.

Listings are kept as a state table partitioned by ``snapshot_id`` and
``batch_id``. A note names the newest two, and only these are read again, so a
batch takes as long after many listings as after a few. Events are a log partitioned by
``to_snapshot``, the later listing of the pair. A listing may arrive in
several files and batches: each one compares all that has arrived of it and
replaces its events, so the log is right once the listing is complete, and a
replayed batch changes nothing. Event counts per type are written to
the driver's log, as a watcher's log would show them; the events
themselves stay in the table, however many there are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.changes import change_report
from recordflow.streaming.parts import LatestNote

LISTING_SCHEMA = "snapshot_id INT, taken_at TIMESTAMP, path STRING, length BIGINT, mtime BIGINT"
LISTING_COLUMNS = ["snapshot_id", "taken_at", "path", "length", "mtime"]

log = logging.getLogger(__name__)


class ListingEventWriter:
    """``foreachBatch``: log the change events of newly arrived listings."""

    def __init__(self, events_path: str, state_path: str):
        self.events_path = events_path
        self.state_path = state_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (
            batch.select(*LISTING_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_id", "batch_id")
            .parquet(self.state_path)
        )
        arrived = batch.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at")).collect()
        if not arrived:
            return
        latest = LatestNote(f"{self.state_path}/_latest", "snapshot_id INT, taken_at TIMESTAMP")
        taken = {row["snapshot_id"]: row["taken_at"] for row in [*arrived, *latest.before(spark, batch_id)]}
        first = min(row["taken_at"] for row in arrived)
        before = max((at for at in taken.values() if at < first), default=first)
        folders = [f"{self.state_path}/snapshot_id={snapshot}" for snapshot, at in taken.items() if at >= before]
        state = spark.read.schema(f"{LISTING_SCHEMA}, batch_id BIGINT").option("basePath", self.state_path).parquet(*folders)
        events = change_report(state).persist()
        try:
            for snapshot in sorted(r["snapshot_id"] for r in arrived):
                new = events.where(F.col("to_snapshot") == snapshot)
                new.drop("to_snapshot").write.mode("overwrite").parquet(f"{self.events_path}/to_snapshot={snapshot}")
                for r in new.groupBy("event_type").count().orderBy("event_type").collect():
                    log.info("listing %d: %d %s events", snapshot, r["count"], r["event_type"])
        finally:
            events.unpersist()
        newest = sorted(taken.items(), key=lambda listing: listing[1])[-2:]
        latest.write(spark, batch_id, newest)


def listing_event_stream(
    spark: SparkSession,
    listings_folder: str,
    events_path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start logging the change events of listings arriving in ``listings_folder``.

    Listings are Parquet files with ``snapshot_id, taken_at, path, length,
    mtime``; identical repeated rows count once. Listings must arrive in the
    order they were taken.
    """
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(listings_folder)
    return (
        stream.writeStream.foreachBatch(ListingEventWriter(events_path, state_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "3 seconds"}))
        .start()
    )


def logged_events(spark: SparkSession, events_path: str) -> DataFrame:
    """Every logged event: ``from_snapshot, to_snapshot, path, event_type,
    old_length, new_length``."""
    return spark.read.parquet(events_path).select(
        "from_snapshot", "to_snapshot", "path", "event_type", "old_length", "new_length"
    )
