"""The cell table: wide-column cells stored as a partitioned Parquet table.

One row per cell write: ``row_key BINARY, family STRING, qualifier STRING,
value BINARY, version BIGINT``, partitioned by the micro-batch that wrote
it (``batch_id BIGINT``). The table is registered in the session catalog
at an explicit location, so it outlives the session: opening it again in a
new session re-registers it and recovers its partitions.

Beside the data, hidden folders hold the metadata and compacted cells, which
Spark's readers skip because their names start with ``_``:

* ``_families``: the declared column families and how many versions each
  keeps. A cell in an undeclared family is an error, as in a wide-column
  store.
* ``_sequence``: per written batch, the highest sequence number (version)
  it used, so that the next batch - or a replay after a restart - knows
  where its numbers start without scanning the cells.
* ``_folded``: cells of many batches in a few large files, see ``compaction``.

One streaming writer owns a table: the checkpoint it was first written
with is recorded in ``_writer``, and a different or fresh checkpoint on a
non-empty table is refused, because a new checkpoint restarts the batch
ids at 0 and would overwrite earlier partitions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recordflow.streaming.storage import children, has_children, path_exists, qualified, sql_string

CELL_COLUMNS = "row_key BINARY, family STRING, qualifier STRING, value BINARY, version BIGINT"

#: Batches above ``after`` and up to ``upto`` whose cells ``folder`` holds.
FOLDED_NOTE = "after BIGINT, upto BIGINT, n_cells BIGINT, folder STRING"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> None:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table name: {name!r}")


@dataclass(frozen=True)
class CellTable:
    """A handle on a cell table: its name, location and declared families."""

    name: str
    location: str
    families: dict[str, int]

    @property
    def families_path(self) -> str:
        return f"{self.location.rstrip('/')}/_families"

    @property
    def sequence_path(self) -> str:
        return f"{self.location.rstrip('/')}/_sequence"

    @property
    def writer_path(self) -> str:
        return f"{self.location.rstrip('/')}/_writer"

    @property
    def folded_path(self) -> str:
        return f"{self.location.rstrip('/')}/_folded"

    def folded(self, spark: SparkSession) -> list[Row]:
        """The notes of compacted batches that count, first batches first.

        Each continues where the one before ends; of several that could, the one
        that reaches furthest does.
        """
        notes = f"{self.folded_path}/notes"
        if not path_exists(spark, notes):
            return []
        parts, last = [], -1
        for note in spark.read.schema(FOLDED_NOTE).parquet(notes).orderBy("after", F.desc("upto"), "folder").collect():
            if note["after"] == last:
                parts.append(note)
                last = note["upto"]
        return parts

    def read(self, spark: SparkSession) -> DataFrame:
        """All cells, with ``batch_id``; compacted batches come from their larger files."""
        cells, parts = spark.table(self.name), self.folded(spark)
        if not parts:
            return cells
        larger = spark.read.schema(cells.schema).parquet(*[f"{self.folded_path}/{part['folder']}" for part in parts])
        return larger.unionByName(cells.where(F.col("batch_id") > parts[-1]["upto"]))

    def show_partitions(self, spark: SparkSession) -> None:
        """Let the catalog read what counts: compacted cells, and the batches after them.

        Cells compacted together are one partition, under the last of their batches. The
        others' partitions only leave the catalog; their files stay. The catalog changes
        partition by partition, so a query planned meanwhile may see some cells twice.
        """
        parts = self.folded(spark)
        last = parts[-1]["upto"] if parts else -1
        numbers = (int(name.partition("=")[2]) for name in children(spark, self.location, "batch_id="))
        later = {number for number in numbers if number > last}
        known = {int(row["partition"].partition("=")[2]) for row in spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        for part in parts:
            clause = f"PARTITION (batch_id = {part['upto']})"
            folder = sql_string(f"{self.folded_path}/{part['folder']}")
            change = f"{clause} SET LOCATION" if part["upto"] in known else f"ADD {clause} LOCATION"
            spark.sql(f"ALTER TABLE {self.name} {change} {folder}")
        counted = later | {part["upto"] for part in parts}
        for change, separator, numbers in (
            ("ADD IF NOT EXISTS", " ", later - known), ("DROP IF EXISTS", ", ", known - counted)
        ):
            if numbers:
                clauses = separator.join(f"PARTITION (batch_id = {number})" for number in sorted(numbers))
                spark.sql(f"ALTER TABLE {self.name} {change} {clauses}")
        spark.catalog.refreshTable(self.name)

    def is_empty(self, spark: SparkSession) -> bool:
        """True if no batch has left cells, not even one that failed before noting them."""
        return not has_children(spark, self.sequence_path) and not has_children(spark, self.location, "batch_id=")

    def last_version_before(self, spark: SparkSession, batch_id: int) -> int:
        """The highest version written by a batch before ``batch_id``, or 0."""
        if not path_exists(spark, self.sequence_path):
            return 0
        log = spark.read.parquet(self.sequence_path).where(F.col("batch_id") < batch_id)
        row = log.agg(F.max(F.struct("batch_id", "last_version")).alias("m")).collect()[0]["m"]
        return int(row["last_version"]) if row is not None else 0

    def record_batch(self, spark: SparkSession, batch_id: int, last_version: int, n_cells: int) -> None:
        """Note the highest version a batch wrote; a replay writes the same note."""
        note = spark.createDataFrame([(int(last_version), int(n_cells))], "last_version BIGINT, n_cells BIGINT")
        note.coalesce(1).write.mode("overwrite").parquet(f"{self.sequence_path}/batch_id={batch_id}")

    def overwrite_batch(self, spark: SparkSession, cells: DataFrame, batch_id: int) -> None:
        """Replace the partition of ``batch_id`` with ``cells``; other batches stay.

        A compacted batch is complete, so its replay is skipped.
        """
        parts = self.folded(spark)
        if parts and batch_id <= parts[-1]["upto"]:
            return
        view = f"_cells_batch_{self.name}"
        cells.select("row_key", "family", "qualifier", "value", "version").createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION (batch_id = {int(batch_id)}) "
            f"SELECT row_key, family, qualifier, value, version FROM {view}"
        )
        spark.catalog.dropTempView(view)

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Bind the table to one streaming checkpoint.

        A non-empty table accepts only the checkpoint that wrote it, and only
        while that checkpoint still holds its progress. An empty one goes to
        whichever checkpoint asks last.
        """
        ck = qualified(spark, checkpoint)
        owner = None
        if path_exists(spark, self.writer_path):
            owner = spark.read.parquet(self.writer_path).collect()[0]["checkpoint"]
        if not self.is_empty(spark):
            if owner != ck or not has_children(spark, f"{checkpoint.rstrip('/')}/offsets"):
                raise RuntimeError(
                    f"cell table {self.name} already holds cells written with checkpoint {owner}; "
                    f"refusing checkpoint {ck}"
                )
        if owner != ck:
            spark.createDataFrame([(ck,)], "checkpoint STRING").coalesce(1).write.mode("overwrite").parquet(
                self.writer_path
            )


def _catalog_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _register(spark: SparkSession, name: str, location: str, families: dict[str, int]) -> None:
    """Register the table at ``location`` in the session catalog.

    A cell table's entry that points elsewhere is replaced: it is external, so
    its cells stay. Any other table of that name is left alone, with an error.
    """
    current = _catalog_location(spark, name)
    if current is not None and qualified(spark, current) != qualified(spark, location):
        details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if details.get("Type") != "EXTERNAL" or "cell.families" not in (details.get("Table Properties") or ""):
            raise ValueError(f"{name} is the name of another table, at {current}")
        spark.sql(f"DROP TABLE {name}")
    props = ",".join(f"{f}:{v}" for f, v in sorted(families.items()))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({CELL_COLUMNS}, batch_id BIGINT) USING parquet "
        f"PARTITIONED BY (batch_id) LOCATION {sql_string(location)} "
        f"TBLPROPERTIES ('cell.families' = {sql_string(props)})"
    )
    CellTable(name, location, families).show_partitions(spark)


def create_cell_table(spark: SparkSession, name: str, location: str, families: dict[str, int]) -> CellTable:
    """Create the cell table with its families if it does not exist yet.

    Creating a table that exists already changes nothing and keeps its
    cells and its declared families.
    """
    _check_name(name)
    if not families:
        raise ValueError("a cell table needs at least one column family")
    probe = CellTable(name, location, dict(families))
    if path_exists(spark, probe.families_path):
        return open_cell_table(spark, name, location)
    rows = [(f, int(v)) for f, v in sorted(families.items())]
    spark.createDataFrame(rows, "family STRING, max_versions INT").coalesce(1).write.mode("errorifexists").parquet(
        probe.families_path
    )
    _register(spark, name, location, probe.families)
    return probe


def open_cell_table(spark: SparkSession, name: str, location: str) -> CellTable:
    """Open an existing cell table from its location, registering it in this session."""
    _check_name(name)
    fam_path = f"{location.rstrip('/')}/_families"
    if not path_exists(spark, fam_path):
        raise FileNotFoundError(f"no cell table at {location}")
    rows = spark.read.parquet(fam_path).collect()
    families = {r["family"]: int(r["max_versions"]) for r in rows}
    _register(spark, name, location, families)
    return CellTable(name, location, families)


def declared_families(table: CellTable) -> list[str]:
    return sorted(table.families)


def table_families_frame(spark: SparkSession, table: CellTable) -> DataFrame:
    """The declared families read back from the table: ``table_name, family, max_versions``."""
    return spark.read.parquet(table.families_path).select(
        F.lit(table.name).alias("table_name"), "family", F.col("max_versions").cast("int")
    )
