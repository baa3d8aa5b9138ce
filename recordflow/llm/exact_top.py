"""Exact top-k search by inner product with a pivot-distance index.

One more component, the root of what a vector's squared length lacks to the
largest one, gives all vectors the same length. The largest inner product is
then the smallest distance, and distances obey the triangle inequality. Each
vector is keyed by its nearest pivot and its distance to it. Vectors of one
pivot form annuli, and an annulus whose distance from the pivot differs from
the query's by some gap holds nothing nearer than that gap.

A query first searches the annuli around its own distance in its own pivot's
cell. The score it reaches there is a lower bound for its results, and only
annuli that may hold a better one are searched afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.vectors import all_finite, by_length, first_copies, in_blocks, matrix, ranked, shuffled, top
from recordflow.session import saved

#: Vectors that serve as pivots, and annuli per largest distance.
PIVOTS, RINGS = 64, 64

#: Rows of a block of candidates and of queries.
CANDIDATES, QUERIES = 4096, 1024

#: Distances are rounded; bounds give way by this share.
SLACK = 1e-9


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.concatenate([vectors, rest[:, None]], 1)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", pivots, pivots)
    return np.sqrt(np.maximum(squares - 2 * vectors @ pivots.T, 0))


def _keyed(pivots: np.ndarray, longest: float):
    """Vectors -> the same with their nearest pivot, distance and annulus."""
    width = 2 * np.sqrt(longest) / RINGS or 1.0

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _distances(_lifted(matrix(batch.column("vector")), longest), pivots)
                pivot = far.argmin(1)
                near = far[np.arange(len(far)), pivot]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(pivot.astype(np.int32)), pa.array((near / width).astype(np.int32)),
                        batch.column("vec_id"), batch.column("vector"), pa.array(near),
                    ],
                    names=["pivot", "ring", "vec_id", "vector", "distance"],
                )

    return find


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: in doubles where those are exact, else in integers."""
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 2**53:
        return left.astype(np.float64) @ right.T.astype(np.float64)
    return left @ right.T


def _searched(count: int, pivots: np.ndarray, longest: float):
    """Blocks of queries and candidates -> the best pairs that can matter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked, given = batch.column("queries")[row].values, batch.column("candidates")[row].values
                own = asked.field("vec_id").to_numpy()
                queries = matrix(asked.field("vector"), np.int64)
                needed = asked.field("needed").to_numpy(zero_copy_only=False).astype(np.float64)
                rings = given.field("distance").to_numpy()
                # The nearest that an annulus can lie to a query, and the score that this allows.
                at = _distances(_lifted(queries.astype(np.float64), longest), pivots[batch.column("pivot")[row].as_py()][None])[:, 0]
                gap = np.maximum(np.maximum(at - rings.max(), rings.min() - at), 0) * (1 - SLACK)
                most = longest - gap * gap / 2
                open_ = np.flatnonzero(most * (1 + SLACK) + 1 >= needed)
                if not len(open_):
                    continue
                ids = given.field("vec_id").to_numpy()
                scores = _product(queries[open_], matrix(given.field("vector"), np.int64))
                hidden = scores.astype(np.float64)
                hidden[(ids[None] == own[open_, None]) | (scores < needed[open_, None])] = -np.inf
                found, best = top(hidden, ids, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[open_][found]), pa.array(ids[best]), pa.array(scores[found, best].astype(np.int64))],
                    names=["query_id", "vec_id", "score"],
                )

    return find


def scaled(vector: Column, steps: int = 256) -> Column:
    """Each component x as floor(steps * x), x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def exact_top(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """Each query's ``count`` vectors of highest inner product, exactly.

    Both tables need ``vec_id`` (long) and ``vector`` (array of whole numbers);
    other columns are ignored. A query doesn't find the vector with its own id.
    Returns ``query_id, rank, vec_id, score`` (long), ties to the smaller
    ``vec_id``. Null and empty vectors, those with null or non-finite components
    and rows without an id take no part; zero vectors do. A query only meets
    vectors of its own length.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & all_finite(F.col("vector"))).select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )

    return by_length(usable(vectors), usable(queries), lambda given, asked, size: _top(given, asked, size, count))


def _top(vectors: DataFrame, queries: DataFrame, size: int, count: int) -> DataFrame:
    """The search among usable vectors of ``size`` components."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.union(queries).agg(F.max(square)).first()[0] or 0.0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([row.vector for row in chosen], np.float64).reshape(len(chosen), size)
    pivots = _lifted(pivots, longest) if len(chosen) else np.zeros((1, size + 1))
    kind = "pivot int, ring int, vec_id long, vector array<long>, distance double"
    keyed = _keyed(pivots, longest)
    index = saved(
        in_blocks(first_copies(vectors, count + 1).mapInArrow(keyed, kind), ["pivot", "ring"], CANDIDATES, "candidates"),
        "pivot-index",
    )
    asked = saved(queries.mapInArrow(keyed, kind), "queries")
    result = "query_id long, vec_id long, score long"
    search = _searched(count, pivots, longest)

    def blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
        return in_blocks(rows.select(*keys, "vec_id", "vector", "needed"), keys, QUERIES, "queries")

    around = asked.withColumn("needed", F.lit(float("-inf"))).withColumn(
        "ring", F.explode(F.sequence(F.col("ring") - 1, F.col("ring") + 1))
    )
    columns = ["pivot", "queries", "candidates"]
    first = blocks(around, ["pivot", "ring"]).join(shuffled(index), ["pivot", "ring"]).select(*columns).mapInArrow(search, result)
    bound = ranked(first, count).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("found"))
    needed = F.when(F.col("found") >= count, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    everywhere = asked.drop("pivot").join(shuffled(bound), F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", needed.alias("needed")
    )
    everywhere = blocks(everywhere, []).withColumn("pivot", F.explode(F.sequence(F.lit(0), F.lit(len(pivots) - 1))))
    return ranked(everywhere.join(shuffled(index), "pivot").select(*columns).mapInArrow(search, result), count)
