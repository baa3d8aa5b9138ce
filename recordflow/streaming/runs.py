"""Running streams: bounded runs, previews and resumable reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_until_consumed(query: StreamingQuery) -> None:
    """Let a running query process everything available, then stop it.

    A failure in any micro-batch stops the query and is raised here.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def await_bounded(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def append_to_folder(stream: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per record."""
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


class PreviewWriter:
    """A ``foreachBatch`` function that prints up to ``n`` records of every
    micro-batch and notes how many it had and how many it showed."""

    def __init__(self, stats_path: str, run: int, n: int = 10):
        self.stats_path = stats_path
        self.run = run
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            n_records = batch.count()
            shown = batch.limit(self.n).collect()
            for row in shown:
                print(row)
            stats = spark.createDataFrame(
                [(self.run, int(n_records), len(shown))], "run INT, n_records BIGINT, n_shown INT"
            )
            stats.coalesce(1).write.mode("overwrite").parquet(f"{self.stats_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()


def preview_stats(spark: SparkSession, stats_path: str) -> DataFrame:
    """Per run, the records of its micro-batches and how many were shown."""
    return spark.read.parquet(stats_path).groupBy("run").agg(
        F.sum("n_records").cast("long").alias("n_records"), F.sum("n_shown").cast("int").alias("n_shown")
    )
