"""Profiles of a topic: keys, partitions and payload shapes.

These check an ingest before or after it runs: which keys are hot or
missing, whether every partition's offsets were read once, and how many
payloads are too short to make a cell. All are single aggregates that
Spark combines inside each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import split_fields

APPROX_RSD = 0.01
"""Relative standard deviation of the distinct-count sketches (HyperLogLog++)."""


def key_message_counts(decoded: DataFrame) -> DataFrame:
    """Rows and time range per ``(topic, key)``; null keys form one group per topic."""
    return decoded.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def partition_offset_ranges(raw: DataFrame) -> DataFrame:
    """Rows, distinct offsets, offset and time range per ``(topic, partition)``."""
    return raw.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("offset").alias("n_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def payload_field_profile(decoded: DataFrame) -> DataFrame:
    """Rows per ``(topic, n_fields)``: the payload's comma fields, trailing
    empty ones dropped; a null payload has null fields."""
    n_fields = F.when(F.col("value").isNotNull(), F.size(split_fields("value"))).cast("int")
    return decoded.groupBy("topic", n_fields.alias("n_fields")).agg(F.count(F.lit(1)).alias("n"))


def distinct_keys_approx(decoded: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-null keys per topic, from a mergeable sketch."""
    return decoded.groupBy("topic").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("n_keys")
    )


def distinct_approx(df: DataFrame, column: str, out: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct non-null values of one column, as a one-row table."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(out))
