"""Streaming counts, totals, titles and current cells.

Two replay-safe patterns are used:

* **Running aggregates** (``key_counts_stream``) keep their state in Spark's
  state store and emit, per micro-batch, the groups that changed (``update``
  mode). The current result is the newest update of every group.
* **Per-batch partial results** (``agency_counts_stream``,
  ``regional_totals_stream``, ``cell_upsert_stream``) are computed inside
  ``foreachBatch`` without a state store: each batch adds its partial counts,
  totals or winning cells to those of the batches before it, and writes its
  rejected rows, if it has any, with their reason.

Updates and partial results are merged by key as they pile up, see
``parts``, so reading a result takes a few files after any number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.numbers import lenient_int
from recordflow.operators import facilities as fac
from recordflow.operators.cells import latest_by_position
from recordflow.operators.outcomes import REASON
from recordflow.operators.records import decode_records, payload_cells
from recordflow.sources.text import csv_records
from recordflow.sources.topics import topic_stream
from recordflow.streaming.parts import MergedParts, latest_values


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files arriving in ``folder``, each file read once."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class UpdateWriter:
    """``foreachBatch``: add the changed groups of a running aggregate to its parts."""

    def __init__(self, parts: MergedParts):
        self.parts = parts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.parts.add(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)


def _key_counts(path: str) -> MergedParts:
    return MergedParts(path, latest_values(["topic", "key"], ["n"]))


def _regional_totals(path: str) -> MergedParts:
    return MergedParts(path, lambda parts: parts.groupBy("agency").agg(F.sum("total").alias("total")))


def _line_counts(out_dir: str) -> MergedParts:
    return MergedParts(f"{out_dir}/counts", lambda parts: parts.groupBy("key").agg(F.sum("n").alias("n")))


def _cells(out_dir: str) -> MergedParts:
    return MergedParts(f"{out_dir}/cells", latest_by_position)


def key_counts_stream(spark: SparkSession, topics: list[str], source_path: str, updates_path: str,
                      checkpoint: str, trigger: dict, bootstrap_servers: str | None = None,
                      **subscription) -> StreamingQuery:
    """Running record count per ``(topic, key)``; null keys form one group per topic.

    ``subscription`` goes to ``topic_stream``: start position, rate limits, broker options.
    """
    decoded = decode_records(topic_stream(spark, topics, bootstrap_servers, source_path, **subscription))
    counts = decoded.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, UpdateWriter(_key_counts(updates_path)), checkpoint, trigger, "update")


def key_counts_result(spark: SparkSession, updates_path: str) -> DataFrame:
    return _key_counts(updates_path).result(spark).drop("batch_id")


class RegionalTotalsWriter:
    """``foreachBatch``: add the camera totals of arrived export lines to the running totals."""

    def __init__(self, totals_path: str, prefix: str, threshold: int):
        self.totals_path = totals_path
        self.prefix = prefix
        self.threshold = threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = fac.threshold_filter(fac.prefix_filter(csv_records(batch), "_c2", self.prefix), "_c13", self.threshold)
        totals = kept.groupBy(F.col("_c0").alias("agency")).agg(F.sum(lenient_int("_c4").cast("long")).alias("total"))
        _regional_totals(self.totals_path).add(totals, batch_id)


def regional_totals_stream(spark: SparkSession, folder: str, totals_path: str, checkpoint: str, trigger: dict,
                           prefix: str = fac.DEFAULT_PROVINCE, threshold: int = fac.DEFAULT_THRESHOLD,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running regional camera totals per agency over arriving CSV exports.

    ``regional_totals_result`` gives the totals after any batch. They are kept as a few
    small parts, since a state store would open and save all its partitions for every batch.
    """
    writer = RegionalTotalsWriter(totals_path, prefix, threshold)
    return _start(line_stream(spark, folder, max_files_per_trigger), writer, checkpoint, trigger)


def regional_totals_result(spark: SparkSession, totals_path: str) -> DataFrame:
    return _regional_totals(totals_path).result(spark)


def titles_stream(spark: SparkSession, folder: str, out_path: str, checkpoint: str, trigger: dict,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Titles of arriving export files, appended exactly once to ``out_path``."""
    titles = fac.titles(line_stream(spark, folder, max_files_per_trigger))
    return (
        titles.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class AgencyPartialWriter:
    """``foreachBatch``: per-batch line counts per agency, rejects diverted."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = fac.key_ones(batch).persist()
        try:
            tagged.where(F.col(REASON).isNotNull()).write.mode("overwrite").parquet(
                f"{self.out_dir}/rejects/batch_id={batch_id}"
            )
            good = tagged.where(F.col(REASON).isNull())
            _line_counts(self.out_dir).add(good.groupBy("key").agg(F.count(F.lit(1)).alias("n")), batch_id)
        finally:
            tagged.unpersist()


def agency_counts_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str, trigger: dict,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Line counts per agency over arriving tab-separated exports."""
    return _start(line_stream(spark, folder, max_files_per_trigger), AgencyPartialWriter(out_dir), checkpoint, trigger)


def agency_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return _line_counts(out_dir).result(spark)


class CellUpsertWriter:
    """``foreachBatch``: per-batch winning cells per coordinate, rejects diverted."""

    def __init__(self, out_dir: str, families: list[str]):
        self.out_dir = out_dir
        self.families = families

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = payload_cells(decode_records(batch), declared_families=self.families, on_error="reject").persist()
        try:
            tagged.where(F.col(REASON).isNotNull()).write.mode("overwrite").parquet(
                f"{self.out_dir}/rejects/batch_id={batch_id}"
            )
            _cells(self.out_dir).add(latest_by_position(tagged.where(F.col(REASON).isNull())), batch_id)
        finally:
            tagged.unpersist()


def cell_upsert_stream(spark: SparkSession, topics: list[str], source_path: str, out_dir: str, checkpoint: str,
                       trigger: dict, families: list[str], bootstrap_servers: str | None = None,
                       **subscription) -> StreamingQuery:
    """Current payload cells maintained from a topic stream.

    ``subscription`` goes to ``topic_stream``: start position, rate limits, broker options.
    """
    stream = topic_stream(spark, topics, bootstrap_servers, source_path, **subscription)
    return _start(stream, CellUpsertWriter(out_dir, families), checkpoint, trigger)


def current_cells_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current cells: per coordinate, the winner with the greatest position."""
    return _cells(out_dir).result(spark)
