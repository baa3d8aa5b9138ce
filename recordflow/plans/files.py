"""Jobs over directory listings (``file_listings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators.changes import change_counts, change_report, rename_report
from recordflow.session import read_table


def file_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file change between consecutive listings."""
    return change_report(read_table(spark, tables_dir, "file_listings"))


def file_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per change type between consecutive listings."""
    return change_counts(file_change_report(spark, tables_dir)).select(
        "from_snapshot", "to_snapshot", "event_type", "n_files", "bytes_delta"
    )


def file_rename_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that only moved or changed their name between consecutive listings."""
    return rename_report(read_table(spark, tables_dir, "file_listings"))
