"""Wide-column cells: current values, merges, version retention, families.

A cell is addressed by ``(row_key, family, qualifier)`` - its coordinate -
and may hold several versions. A later put replaces the value at the same
coordinate. Ties are broken by comparing structs, so the winner is found
by one map-side-combined aggregate per coordinate: a coordinate that
holds a large share of all rows is reduced inside each input task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COORDINATE = ["row_key", "family", "qualifier"]


def current_cells(cells: DataFrame, value: str = "value", version: str = "version") -> DataFrame:
    """The value with the greatest version at each coordinate.

    Among different values with that version, the greatest in UTF-8 byte
    order wins. Repeated rows count once. Returns the coordinate,
    ``version`` and ``cell_value``.
    """
    best = F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x")))
    return cells.groupBy(*COORDINATE).agg(best.alias("_best")).select(
        *COORDINATE, F.col("_best.v").alias("version"), F.col("_best.x").alias("cell_value")
    )


def merge_cells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming cells into stored ones; the newest version wins.

    ``stored`` has the coordinate, ``version`` and ``value``; ``incoming``
    has the coordinate, ``version``, ``cell_value``, ``src_partition`` and
    ``src_offset``. At equal versions an incoming cell beats a stored one, a
    later ``(src_partition, src_offset)`` beats an earlier incoming one, and
    among stored cells the greatest value in UTF-8 byte order wins.
    Returns the coordinate, ``version``, ``cell_value`` and ``source``.
    """
    s = stored.select(
        *COORDINATE, "version", F.lit(0).alias("_side"),
        F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_o"),
        F.col("value").alias("cell_value"),
    )
    i = incoming.select(
        *COORDINATE, "version", F.lit(1).alias("_side"),
        F.col("src_partition").alias("_p"), F.col("src_offset").alias("_o"),
        "cell_value",
    )
    rank = F.struct("version", "_side", "_p", "_o", "cell_value")
    return s.unionByName(i).groupBy(*COORDINATE).agg(F.max(rank).alias("_best")).select(
        *COORDINATE,
        F.col("_best.version").alias("version"),
        F.col("_best.cell_value").alias("cell_value"),
        F.when(F.col("_best._side") == 1, "incoming").otherwise("stored").alias("source"),
    )


def latest_by_position(cells: DataFrame) -> DataFrame:
    """Per coordinate, the cell of the record with the greatest source position."""
    best = F.max(F.struct("src_partition", "src_offset", "cell_value"))
    return cells.groupBy(*COORDINATE).agg(best.alias("_best")).select(
        *COORDINATE,
        F.col("_best.cell_value").alias("cell_value"),
        F.col("_best.src_partition").alias("src_partition"),
        F.col("_best.src_offset").alias("src_offset"),
    )


def table_families(families: DataFrame, table_name: str) -> DataFrame:
    """Declared families of one table: ``family, max_versions``, once each."""
    return (
        families.where(F.col("table_name") == table_name)
        .groupBy("family")
        .agg(F.max("max_versions").alias("max_versions"))
    )


def top_versions(cells: DataFrame, keep: str = "max_versions", salt_buckets: int = 16) -> DataFrame:
    """Keep the ``keep`` newest versions of each coordinate, ranked from 1.

    ``cells`` has one row per coordinate and version. The top versions are
    first taken within ``salt_buckets`` slices of each coordinate, then
    across the survivors, so a coordinate with very many versions is spread
    over several tasks and the final ranking sees at most
    ``salt_buckets * keep`` rows per coordinate.
    """
    order = [F.col("version").desc()]
    salted = cells.withColumn("_salt", F.pmod(F.xxhash64("version"), F.lit(salt_buckets)))
    local = Window.partitionBy(*COORDINATE, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= F.col(keep))
    final = Window.partitionBy(*COORDINATE).orderBy(*order)
    return (
        pre.drop("_salt", "_r")
        .withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= F.col(keep))
    )


def retain_versions(cells: DataFrame, families: DataFrame, table_name: str) -> DataFrame:
    """Keep, per coordinate, the newest versions its family retains.

    Cells of families the table does not declare are dropped. Repeated rows
    count once; several values at one version keep the greatest in UTF-8
    byte order. Returns the coordinate, ``version``, ``cell_value`` and
    ``rank`` (1 for the newest).
    """
    distinct_versions = cells.groupBy(*COORDINATE, "version").agg(F.max("value").alias("cell_value"))
    declared = table_families(families, table_name)
    with_limit = distinct_versions.join(declared, "family")
    return top_versions(with_limit).select(*COORDINATE, "version", "cell_value", "rank")


def undeclared_family_cells(cells: DataFrame, families: DataFrame, table_name: str) -> DataFrame:
    """Cells whose family the table does not declare (exact comparison)."""
    declared = table_families(families, table_name).select("family")
    return cells.join(declared, "family", "left_anti")
