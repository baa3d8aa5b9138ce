"""Jobs over stored cell versions (``stored_cells``) and declared families
(``cell_families``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.cells import COORDINATE, current_cells, merge_cells, retain_versions, table_families
from recordflow.operators.outcomes import REASON, divert, first_reason
from recordflow.operators.records import decode_records, payload_cells
from recordflow.operators.regions import in_regions, region_starts
from recordflow.plans.records import TELEMETRY_TOPIC, VEHICLE_TABLE
from recordflow.session import read_table, saved, scratch_dir
from recordflow.streaming.published import publish


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every stored cell: the greatest version wins."""
    return current_cells(read_table(spark, tables_dir, "stored_cells"))


def cell_version_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of ``vehicle_cells`` each family keeps, ranked newest first."""
    cells = read_table(spark, tables_dir, "stored_cells")
    families = read_table(spark, tables_dir, "cell_families")
    return retain_versions(cells, families, VEHICLE_TABLE)


def incoming_telemetry_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry payload cells, versioned by record time in epoch milliseconds.

    Records with a null payload or fewer than four fields are skipped.
    """
    raw = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == TELEMETRY_TOPIC)
    decoded = decode_records(raw).withColumn(
        "version", F.floor(F.unix_micros("ts") / F.lit(1000)).cast("long")
    )
    tagged = payload_cells(decoded, on_error="reject", keep=("version",))
    return tagged.where(F.col(REASON).isNull()).drop(REASON)


def merge_into(stored: DataFrame, incoming: DataFrame, name: str, root: str) -> DataFrame:
    """Merge incoming cells into stored ones as the next version of the table ``name``.

    ``stored`` may be that table itself, with ``cell_value`` as its ``value``. Readers see the
    version before until the new one is complete. Merging the same cells again gives the
    same rows.
    """
    return publish(merge_cells(stored, incoming), name, root)


def cell_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert telemetry payload cells into the stored cell table, newest version winning."""
    stored = read_table(spark, tables_dir, "stored_cells")
    incoming = incoming_telemetry_cells(spark, tables_dir)
    return merge_into(stored, incoming, "current_vehicle_cells", scratch_dir(spark, "current_cells"))


def load_regions(cells: DataFrame, families: DataFrame, table_name: str, most: int, root: str) -> DataFrame:
    """Load exported cells into a new table below ``root``, cut into at most ``most`` regions.

    ``regions`` holds one file per region, its cells in order; ``splits`` the first row key
    of each region; ``diverted`` the cells as they came, with those of undeclared families
    and their reason apart. Repeated cells count once, and of several values at one version
    the greatest stays. Choose ``most`` so that a region suits one task.
    """
    spark, root = cells.sparkSession, root.rstrip("/")
    declared = F.broadcast(table_families(families, table_name).select(F.col("family").alias("_declared")))
    tagged = cells.join(declared, F.col("family") == F.col("_declared"), "left").withColumn(
        REASON, first_reason((F.col("row_key").isNull(), "no_row_key"), (F.col("_declared").isNull(), "undeclared_family"))
    )
    good, _ = divert(tagged.drop("_declared"), f"{root}/diverted")
    distinct = saved(good.groupBy(*COORDINATE, "version").agg(F.max("value").alias("cell_value")), "distinct-cells")
    starts = region_starts(distinct, most)
    splits = spark.createDataFrame([*enumerate(starts, 1)], "region INT, first_row_key STRING")
    splits.coalesce(1).write.parquet(f"{root}/splits")
    placed = in_regions(distinct, starts)
    placed.write.partitionBy("region").parquet(f"{root}/regions")
    return spark.read.schema(placed.schema).parquet(f"{root}/regions")


def cell_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exported cells of ``vehicle_cells`` into a new table of at most 16 regions."""
    cells, families = (read_table(spark, tables_dir, name) for name in ("stored_cells", "cell_families"))
    loaded = load_regions(cells, families, VEHICLE_TABLE, 16, scratch_dir(spark, "loaded_cells"))
    return loaded.select("region", "position", *COORDINATE, "version", "cell_value")


def declared_table_families(families: DataFrame, table_name: str) -> dict[str, int]:
    """The declared families of a table with the versions each keeps."""
    rows = table_families(families, table_name).collect()
    return {r["family"]: int(r["max_versions"]) for r in rows}


def create_tables(spark: SparkSession, families: DataFrame, names: list[str], root: str) -> dict:
    """Create each named cell table under ``root`` with its declared families."""
    from recordflow.streaming.cell_table import create_cell_table

    return {
        n: create_cell_table(spark, n, f"{root.rstrip('/')}/{n}", declared_table_families(families, n))
        for n in names
    }


def cell_table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the vehicle and alert cell tables, twice, and read their
    declared families back from a new session."""
    from recordflow.streaming.cell_table import open_cell_table, table_families_frame

    families = read_table(spark, tables_dir, "cell_families")
    names = ["vehicle_cells", "alert_cells"]
    root = scratch_dir(spark, "cell_tables")
    create_tables(spark, families, names, root)
    create_tables(spark, families, names, root)
    fresh = spark.newSession()
    frames = [table_families_frame(fresh, open_cell_table(fresh, n, f"{root}/{n}")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
