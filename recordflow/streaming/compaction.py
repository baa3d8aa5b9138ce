"""Fold the small files of a long-running cell table into larger ones.

An ingest leaves at least one file per micro-batch. Compaction copies the cells
of many batches into a few large files and then notes which batches they hold;
from that note on, ``CellTable.read`` takes those batches from there, and so does
whoever reads the table by its name. Before it, an interrupted compaction has
changed nothing.

The batches' own files stay, so running readers are undisturbed. A replayed batch
that has been compacted is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from recordflow.streaming.cell_table import FOLDED_NOTE, CellTable
from recordflow.streaming.storage import path_exists


def compact_cells(spark: SparkSession, table: CellTable) -> int:
    """Fold the batches written since the last compaction; returns how many cells were copied.

    Files of earlier compactions are folded in as well while they hold at most
    twice the cells gathered so far. Each cell is thus copied only a few times
    over the table's life, and the number of folders grows with its logarithm.
    """
    if not path_exists(spark, table.sequence_path):
        return 0
    parts = table.folded(spark)
    after = parts[-1]["upto"] if parts else -1
    new = spark.read.parquet(table.sequence_path).where(F.col("batch_id") > after).agg(
        F.max("batch_id").alias("upto"), F.sum("n_cells").alias("n_cells")
    ).first()
    if new["upto"] is None:
        return 0
    n_cells = new["n_cells"]
    while parts and parts[-1]["n_cells"] <= 2 * n_cells:
        part = parts.pop()
        after, n_cells = part["after"], n_cells + part["n_cells"]
    folder = f"cells-{uuid.uuid4().hex[:12]}"
    cells = table.read(spark).where((F.col("batch_id") > after) & (F.col("batch_id") <= new["upto"]))
    cells.hint("rebalance").write.parquet(f"{table.folded_path}/{folder}")
    note = spark.createDataFrame([(after, new["upto"], n_cells, folder)], FOLDED_NOTE)
    note.coalesce(1).write.mode("append").parquet(f"{table.folded_path}/notes")
    table.show_partitions(spark)
    return n_cells
