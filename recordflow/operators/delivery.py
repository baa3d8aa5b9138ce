"""Delivery profiles of a topic: late records and repeated deliveries.

Both answer questions an ingest must settle before it runs: how far record
times fall behind the times already delivered (the watermark an event-time
job needs), and how many records are producer retries or redeliveries.

``late_records`` needs, for every record, the greatest time of the records
before it in its topic partition. A window over a whole partition would be
one task per partition, so the running maximum is built from buckets of
``bucket_size`` consecutive offsets instead: the greatest time per bucket
(combined inside each task), a running maximum over that small bucket
table, and a running maximum within each bucket. A hot partition is spread
over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.sequence import bucket_keys

DEFAULT_BUCKET_SIZE = 1 << 16


def late_records(
    records: DataFrame,
    lead: tuple[str, ...] = ("topic", "partition"),
    position: str = "offset",
    time: str = "timestamp",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Every record with ``prior_max_ts``, the greatest ``time`` of the records
    at a lower ``position`` in the same ``lead`` group (null for the first),
    and ``lag_seconds``, how far its own time lies behind that (0 when not
    behind)."""
    keyed, keys, _ = bucket_keys(records, list(lead), position, bucket_size)
    lead_keys, bucket = keys[:-1], keys[-1]
    per_bucket = keyed.groupBy(*keys).agg(F.max(time).alias("_bucket_max"))
    before = Window.partitionBy(*lead_keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, F.max("_bucket_max").over(before).alias("_carry"))
    within = Window.partitionBy(*keys).orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    prior = keyed.withColumn("_within", F.max(time).over(within))
    joined = prior.join(carry, keys)
    prior_max = F.greatest("_carry", "_within")
    lag = F.unix_micros(prior_max) - F.unix_micros(F.col(time))
    return joined.select(
        *records.columns,
        prior_max.alias("prior_max_ts"),
        (F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)) / F.lit(1_000_000)).alias("lag_seconds"),
    )


def lateness_profile(late: DataFrame, lead: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Per ``lead`` group: rows, late rows (behind an earlier record's time)
    and the greatest lag in seconds."""
    return late.groupBy(*lead).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("lag_seconds") > 0, True)).alias("n_late"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def retry_report(decoded: DataFrame) -> DataFrame:
    """Per ``(topic, key)``: ``n_rows``; ``n_positions``, the distinct
    ``(src_partition, src_offset)`` delivered; ``n_redelivered``, rows beyond
    one per position (the same record delivered again); and ``n_repeated``,
    positions beyond one per distinct payload (a key and payload sent again
    at a later offset, as a producer retry does). A null key or payload is a
    value of its own.

    Two aggregates, each combined inside its tasks: per key and payload,
    then per key, so a hot key is reduced before its last shuffle.
    """
    per_payload = decoded.groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("src_partition", "src_offset").alias("p"),
    )
    return per_payload.groupBy("topic", "key").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("p").cast("long").alias("n_positions"),
        (F.sum("n") - F.sum("p")).cast("long").alias("n_redelivered"),
        (F.sum("p") - F.count(F.lit(1))).cast("long").alias("n_repeated"),
    )
