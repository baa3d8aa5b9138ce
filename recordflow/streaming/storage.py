"""File-system checks the driver makes before it plans a job.

These touch metadata only (does a folder exist, is it empty) and go
through Hadoop's ``FileSystem`` API, so they work for any storage Spark
can read, local or distributed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def sql_string(text: str) -> str:
    """``text`` as a string literal for Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names in the folder ``path`` that start with ``prefix``; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(p)]
    return [name for name in names if name.startswith(prefix)]


def has_children(spark: SparkSession, path: str, prefix: str = "") -> bool:
    """True when ``path`` is a folder holding an entry whose name starts with ``prefix``."""
    return bool(children(spark, path, prefix))


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, for comparisons."""
    fs, p = _fs_and_path(spark, path)
    return str(fs.makeQualified(p))
