"""Telemetry ingest: a topic stream into the cell table, one cell per record.

Each micro-batch is handled by ``foreachBatch``:

1. the batch is persisted, so the source is read once however many
   outputs it feeds;
2. the records are decoded and turned into cells by the chosen layout
   (``"message"``: the original re-keyed message, value = comma field 3 of
   its rendering, family ``driverInfo``, qualifier ``kafka``; or
   ``"payload"``: the documented ``row_key,family,qualifier,value``);
3. rejected records are written, with their reason, to the batch's own
   partition of a reject table (or fail the query with ``on_error="fail"``);
4. accepted records are numbered densely, in ``(topic, partition, offset)``
   order, after the highest version any earlier batch wrote; the number is
   the cell's version and, in the message layout, its row key (4 or 8
   big-endian bytes);
5. the cells replace the batch's own partition of the cell table, and the
   batch's highest version is noted.

A replayed batch recomputes the same numbers from the notes of the
batches before it and rewrites the same partition, so replays and
restarts leave the table as if each batch ran once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.outcomes import REASON, check_on_error
from recordflow.operators.records import (
    decode_records,
    message_cells,
    payload_cells,
    rekey_messages,
    wrap_messages,
)
from recordflow.operators.sequence import checked_row_key, sequence_keys
from recordflow.sources.topics import topic_stream
from recordflow.streaming.cell_table import CellTable

LAYOUTS = ("message", "payload")
ORDER_LEAD = ["topic", "src_partition"]
ORDER_POSITION = "src_offset"


@dataclass
class IngestOptions:
    """How records become cells."""

    layout: str = "message"
    key_width: int = 4
    on_error: str = "reject"
    rejects_path: str | None = None
    preview_rows: int = 10
    preview_messages: bool = True
    preview_payloads: bool = False

    def __post_init__(self):
        if self.layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.layout!r}")
        if self.key_width not in (4, 8):
            raise ValueError("key_width must be 4 or 8")
        check_on_error(self.on_error)
        if self.on_error == "reject" and not self.rejects_path:
            raise ValueError("on_error='reject' needs a rejects_path")


def tag_cells(decoded: DataFrame, table: CellTable, layout: str) -> DataFrame:
    """Cells with a ``reason`` for rejected records: position columns,
    ``row_key`` (payload layout only), ``family``, ``qualifier``, ``cell_value``."""
    if layout == "message":
        if "driverInfo" not in table.families:
            raise ValueError(f"table {table.name} does not declare the family driverInfo")
        return message_cells(decoded, on_error="reject").withColumn("row_key", F.lit(None).cast("string"))
    return payload_cells(decoded, declared_families=sorted(table.families), on_error="reject")


def number_cells(cells: DataFrame, start: int, layout: str, key_width: int) -> DataFrame:
    """Assign versions ``start + 1 ...`` and build the stored cell columns."""
    numbered = sequence_keys(cells, ORDER_LEAD, ORDER_POSITION, start=start, seq="version")
    if layout == "message":
        row_key = checked_row_key("version", key_width)
    else:
        row_key = F.col("row_key").cast("binary")
    return numbered.select(
        row_key.alias("row_key"),
        "family",
        "qualifier",
        F.col("cell_value").cast("binary").alias("value"),
        "version",
    )


@dataclass
class CellBatchWriter:
    """The ``foreachBatch`` function of the ingest."""

    table: CellTable
    options: IngestOptions
    _last: dict = field(default_factory=dict)

    def _start(self, spark: SparkSession, batch_id: int) -> int:
        prev = self._last.get("batch_id")
        if prev is not None and prev < batch_id:
            return self._last["version"]
        return self.table.last_version_before(spark, batch_id)

    def previews(self, decoded: DataFrame) -> None:
        n = self.options.preview_rows
        if self.options.preview_messages:
            msgs = rekey_messages(wrap_messages(decoded).select("first", "second"), on_error="reject")
            msgs.where(F.col(REASON).isNull()).select("first", "second").show(n, truncate=False)
        if self.options.preview_payloads:
            decoded.select("value").show(n, truncate=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        tagged = None
        try:
            decoded = decode_records(batch)
            self.previews(decoded)
            tagged = tag_cells(decoded, self.table, self.options.layout).persist()
            if self.options.on_error == "fail":
                bad = tagged.where(F.col(REASON).isNotNull()).select(*ORDER_LEAD, ORDER_POSITION, REASON).limit(1)
                first_bad = bad.collect()
                if first_bad:
                    raise ValueError(f"rejected record in batch {batch_id}: {first_bad[0].asDict()}")
            else:
                rejects = tagged.where(F.col(REASON).isNotNull()).select(
                    *ORDER_LEAD, ORDER_POSITION, "family", REASON
                )
                rejects.write.mode("overwrite").parquet(f"{self.options.rejects_path}/batch_id={batch_id}")
            good = tagged.where(F.col(REASON).isNull()).drop(REASON)
            start = self._start(spark, batch_id)
            # Numbers are dense, so the batch's last version is its start plus
            # its accepted rows; the cells themselves are computed once, by the write.
            n_cells = good.count()
            last = start + n_cells
            if n_cells:
                cells = number_cells(good, start, self.options.layout, self.options.key_width)
                self.table.overwrite_batch(spark, cells, batch_id)
                self.table.record_batch(spark, batch_id, last, n_cells)
            self._last = {"batch_id": batch_id, "version": last}
        finally:
            if tagged is not None:
                tagged.unpersist()
            batch.unpersist()


def start_cell_ingest(
    spark: SparkSession,
    topics: list[str],
    table: CellTable,
    checkpoint: str,
    layout: str = "message",
    bootstrap_servers: str | None = None,
    source_path: str | None = None,
    starting_offsets: str = "latest",
    trigger: dict | None = None,
    key_width: int = 4,
    on_error: str = "reject",
    rejects_path: str | None = None,
    preview_rows: int = 10,
    preview_payloads: bool = False,
    query_name: str | None = None,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    broker_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start streaming ``topics`` into ``table``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default is a
    3-second processing-time trigger. ``max_offsets_per_trigger`` (broker)
    or ``max_files_per_trigger`` (files) bound the size of a micro-batch, and ``broker_options`` are
    further settings of the subscription. The checkpoint must be the one the
    table was first written with (or the table must be empty).
    """
    options = IngestOptions(layout, key_width, on_error, rejects_path, preview_rows, True, preview_payloads)
    table.claim(spark, checkpoint)
    stream = topic_stream(
        spark, topics, bootstrap_servers, source_path, starting_offsets,
        max_files_per_trigger=max_files_per_trigger, max_offsets_per_trigger=max_offsets_per_trigger,
        options=broker_options,
    )
    writer = stream.writeStream.foreachBatch(CellBatchWriter(table, options)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(**(trigger or {"processingTime": "3 seconds"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
