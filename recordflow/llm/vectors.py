"""Blocks of vectors, so that searches run as matrix products inside tasks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices in which copies of one vector are ranked before they meet.
SALTS = 32


def all_finite(vector: Column) -> Column:
    """True for a vector that isn't null or empty and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def by_length(
    vectors: DataFrame, queries: DataFrame, search: Callable[[DataFrame, DataFrame, int], DataFrame]
) -> DataFrame:
    """Let each query meet the vectors of its own length: one ``search`` per length.

    ``search`` gets both tables and the length; without queries, it runs once on none.
    """
    size = F.size("vector")
    lengths = [row["size"] for row in queries.select(size.alias("size")).distinct().orderBy("size").collect()]
    return reduce(
        DataFrame.union,
        [search(vectors.where(size == n), queries.where(size == n), n) for n in lengths or [0]],
    )


def content(vector: Column) -> Column:
    """A 128-bit fingerprint of a vector's components."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def first_copies(rows: DataFrame, count: int) -> DataFrame:
    """Of the rows with equal ``vector``, those with the ``count`` smallest ``vec_id``.

    A search that breaks ties by ``vec_id`` never returns the others, so leaving
    them out changes no result. Many copies are ranked in slices first.
    """
    same = content(F.col("vector"))
    slices = Window.partitionBy(same, F.pmod(F.hash("vec_id"), F.lit(SALTS))).orderBy("vec_id")
    rows = rows.withColumn("_at", F.row_number().over(slices)).where(F.col("_at") <= count)
    rows = rows.withColumn("_at", F.row_number().over(Window.partitionBy(same).orderBy("vec_id")))
    return rows.where(F.col("_at") <= count).drop("_at")


def shuffled(rows: DataFrame) -> DataFrame:
    """Rows for a join that deals both sides to the tasks by key.

    Spark takes an array for one element when it guesses a table's size, so it would
    collect blocks of vectors on the driver and send them whole to every executor.
    """
    return rows.hint("merge")


def in_blocks(rows: DataFrame, keys: list[str], size: int, name: str) -> DataFrame:
    """Rows of equal ``keys`` gathered into arrays of about ``size`` at most.

    Larger groups are split by a hash of ``vec_id`` into as many blocks as they
    need, so no task holds a whole group. There must be few ``keys``, whatever the
    number of rows. Returns the keys and ``name``.
    """
    parts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("_parts"))
    spread = rows.join(F.broadcast(parts), keys or None).withColumn("_part", F.pmod(F.xxhash64("vec_id"), F.col("_parts")))
    rest = [c for c in rows.columns if c not in keys]
    return spread.groupBy(*keys, "_part").agg(F.collect_list(F.struct(*rest)).alias(name)).drop("_part")


def matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def top(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``count`` highest scores, ties to smaller ids."""
    rows, columns = [], []
    for row, values in enumerate(scores):
        if len(values) > count:
            least = np.partition(values, len(values) - count)[len(values) - count]
            at = np.flatnonzero(values >= least)
        else:
            at = np.arange(len(values))
        at = at[np.lexsort((ids[at], -values[at]))][:count]
        at = at[values[at] > -np.inf]
        rows.append(np.full(len(at), row))
        columns.append(at)
    none = np.zeros(0, np.int64)
    return np.concatenate(rows or [none]), np.concatenate(columns or [none])


def ranked(found: DataFrame, count: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's best ``count``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
