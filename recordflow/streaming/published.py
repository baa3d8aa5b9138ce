"""Tables that are rewritten as a whole, and read by name meanwhile.

Each version is written to a folder of its own. Only when it is complete does the
catalog's table move there, in one step. A failed write leaves the version before,
and queries that are running keep the files they started with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recordflow.streaming.parts import LatestNote
from recordflow.streaming.storage import sql_string

#: Marks tables that may be moved, with the folder that holds their versions.
PROPERTY = "published.root"


def _note(root: str) -> LatestNote:
    return LatestNote(f"{root.rstrip('/')}/versions", "folder STRING")


def _owner(spark: SparkSession, name: str) -> str | None:
    """The folder that holds the versions of the table ``name``, or None without such a table.

    A table that wasn't published is an error.
    """
    if not spark.catalog.tableExists(name):
        return None
    properties = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if PROPERTY not in properties:
        raise ValueError(f"{name} is the name of another table")
    return properties[PROPERTY]


def open_published(spark: SparkSession, name: str, root: str) -> DataFrame:
    """The newest version below ``root``, registered as the table ``name`` in this session's catalog.

    A table of that name that wasn't published is left alone, with an error.
    """
    found = _note(root).before(spark)
    if not found:
        raise FileNotFoundError(f"nothing has been published to {root}")
    folder = f"{root.rstrip('/')}/{found[0]['folder']}"
    owner = _owner(spark, name)
    if owner == root:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(folder)}")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    if owner is not None:
        spark.sql(f"DROP TABLE {name}")  # its files stay, as the table is external
    spark.sql(
        f"CREATE TABLE {name} USING parquet LOCATION {sql_string(folder)} "
        f"TBLPROPERTIES ({sql_string(PROPERTY)} = {sql_string(root)})"
    )
    return spark.table(name)


def publish(rows: DataFrame, name: str, root: str) -> DataFrame:
    """Make ``rows`` the next version of the table ``name`` below ``root``, and return it.

    ``rows`` may read the version before. Columns should stay the same from version to version.
    """
    spark, note = rows.sparkSession, _note(root)
    _owner(spark, name)  # fails before anything is written if the name is taken
    before = note.before(spark)
    folder = f"version-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root.rstrip('/')}/{folder}")
    note.write(spark, before[0]["number"] + 1 if before else 0, [(folder,)])
    return open_published(spark, name, root)
