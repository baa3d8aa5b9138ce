"""File changes between directory listings.

A listing is ``(path, length, mtime)`` per file. Comparing two listings of
the same folders gives, per path:

* ``CREATE``   - only in the later listing;
* ``UNLINK``   - only in the earlier listing;
* ``APPEND``   - in both, longer;
* ``TRUNCATE`` - in both, shorter;
* ``METADATA`` - in both, equal length, different mtime (either way).

Unchanged paths give nothing, and a rename shows as UNLINK plus CREATE.
All consecutive pairs of a series of listings are compared at once, by
one aggregate on ``(pair, path)``, so the work is one shuffle of the
listings however many snapshots there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def classify_change(old_length, new_length, old_mtime, new_mtime):
    """The change type of one path, or null when it is unchanged."""
    return (
        F.when(old_length.isNull(), F.lit("CREATE"))
        .when(new_length.isNull(), F.lit("UNLINK"))
        .when(new_length > old_length, F.lit("APPEND"))
        .when(new_length < old_length, F.lit("TRUNCATE"))
        .when(~old_mtime.eqNullSafe(new_mtime), F.lit("METADATA"))
    )


def snapshot_order(listings: DataFrame) -> DataFrame:
    """Each snapshot with its neighbours in time order:
    ``snapshot_id, prev_snapshot, next_snapshot``. One row per snapshot."""
    snaps = listings.groupBy("snapshot_id").agg(F.min("taken_at").alias("taken_at"))
    w = Window.orderBy("taken_at", "snapshot_id")
    return snaps.select(
        "snapshot_id",
        F.lag("snapshot_id").over(w).alias("prev_snapshot"),
        F.lead("snapshot_id").over(w).alias("next_snapshot"),
    )


def paired_listings(listings: DataFrame) -> DataFrame:
    """Every path of each pair of consecutive snapshots, with both its states.

    Returns ``from_snapshot, to_snapshot, path, o, n``: the path's length and
    mtime in the earlier and in the later listing, null where it is missing.

    Each listing row is the earlier side of the pair that starts at its
    snapshot and the later side of the pair that ends there, so it is
    emitted once for each, and one aggregate per ``(pair, path)`` brings
    the two sides together. The listings are read once and shuffled once,
    with repeated rows combined before the shuffle.
    """
    rows = listings.select("snapshot_id", "taken_at", "path", "length", "mtime")
    order = snapshot_order(rows)
    sides = rows.join(order, "snapshot_id").select(
        "path",
        F.explode(F.array(
            F.struct(F.lit(True).alias("old"), F.col("snapshot_id").alias("f"), F.col("next_snapshot").alias("t"),
                     "length", "mtime"),
            F.struct(F.lit(False).alias("old"), F.col("prev_snapshot").alias("f"), F.col("snapshot_id").alias("t"),
                     "length", "mtime"),
        )).alias("s"),
    ).where(F.col("s.f").isNotNull() & F.col("s.t").isNotNull())
    state = F.struct(F.col("s.length").alias("length"), F.col("s.mtime").alias("mtime"))
    return sides.groupBy(F.col("s.f").alias("from_snapshot"), F.col("s.t").alias("to_snapshot"), "path").agg(
        F.max(F.when(F.col("s.old"), state)).alias("o"),
        F.max(F.when(~F.col("s.old"), state)).alias("n"),
    )


def change_report(listings: DataFrame) -> DataFrame:
    """Changes between every pair of consecutive snapshots of a listing table.

    ``listings`` has ``snapshot_id, taken_at, path, length, mtime``;
    identical repeated rows count once. Returns ``from_snapshot,
    to_snapshot, path, event_type, old_length, new_length``.
    """
    paired = paired_listings(listings)
    event = classify_change(F.col("o.length"), F.col("n.length"), F.col("o.mtime"), F.col("n.mtime"))
    return (
        paired.withColumn("event_type", event)
        .where(F.col("event_type").isNotNull())
        .select(
            F.col("from_snapshot").cast("int"), F.col("to_snapshot").cast("int"), "path", "event_type",
            F.col("o.length").alias("old_length"), F.col("n.length").alias("new_length"),
        )
    )


def rename_report(listings: DataFrame) -> DataFrame:
    """Files that only changed their path between consecutive snapshots.

    A path that vanished and one that appeared are the same file if they agree
    in length and mtime and no third changed path does; several candidates
    give no row. Takes listings like ``change_report`` and returns
    ``from_snapshot, to_snapshot, old_path, new_path, length``.
    """
    moved = paired_listings(listings).where(F.col("o").isNull() | F.col("n").isNull())
    state = F.coalesce("o", "n")
    return (
        moved.groupBy(
            F.col("from_snapshot").cast("int"), F.col("to_snapshot").cast("int"),
            state["length"].alias("length"), state["mtime"].alias("mtime"),
        )
        .agg(
            F.count("o").alias("gone"), F.count("n").alias("new"),
            F.max(F.when(F.col("o").isNotNull(), F.col("path"))).alias("old_path"),
            F.max(F.when(F.col("n").isNotNull(), F.col("path"))).alias("new_path"),
        )
        .where("gone = 1 and new = 1")
        .select("from_snapshot", "to_snapshot", "old_path", "new_path", "length")
    )


def change_counts(report: DataFrame) -> DataFrame:
    """Files and bytes per change type and snapshot pair.

    ``bytes_delta`` sums new minus old length, a missing side counting as 0.
    """
    delta = F.coalesce(F.col("new_length"), F.lit(0)) - F.coalesce(F.col("old_length"), F.lit(0))
    return report.groupBy("from_snapshot", "to_snapshot", "event_type").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum(delta).cast("long").alias("bytes_delta")
    )
