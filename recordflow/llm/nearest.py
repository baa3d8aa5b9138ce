"""Approximate nearest neighbours by cross-polytope hashing.

Each hash turns a unit vector by a pseudo-random rotation, three rounds of
random signs and a fast Hadamard transform, and names the nearest signed
axis: the largest component and its sign. A second rotation, of which only the first
components count, splits the vectors of one axis further. Near vectors often share
both axes. Several independent tables, and in each the pairs of axes that come next
for a query, collect the candidates, which are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.vectors import all_finite, by_length, content, first_copies, in_blocks, matrix, ranked, shuffled, top
from recordflow.session import saved

#: Components from which the second axis of a hash is taken.
SECOND_AXES = 2

#: Rows of a block of candidates and of queries.
CANDIDATES, QUERIES = 4096, 1024

#: Groups of candidates that a query meets one by one if it is compared with all vectors.
SLOTS = 64


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors padded to a power of two and turned by the rotation of ``table``."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        width = 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            width *= 2
        out /= np.sqrt(size)
    return out


def axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` nearest pairs of signed axes of each vector as numbers, nearest first.

    The first axis is one of all after a rotation, the second one of the first
    ``SECOND_AXES`` after another.
    """
    away, least = [], []
    for turn, kept in ((2 * table, None), (2 * table + 1, SECOND_AXES)):
        turned = rotated(vectors, turn)[:, :kept]
        both = np.concatenate([turned, -turned], 1)
        nearest = np.argsort(-both, 1, kind="stable")[:, :count]
        gap = both.max(1, keepdims=True) - np.take_along_axis(both, nearest, 1)
        away.append(gap * gap)
        least.append(nearest)
    total = (away[0][:, :, None] + away[1][:, None, :]).reshape(len(vectors), -1)
    named = (least[0][:, :, None] * 2 * SECOND_AXES + least[1][:, None, :]).reshape(len(vectors), -1)
    return np.take_along_axis(named, np.argsort(total, 1, kind="stable")[:, :count], 1)


def _hashed(tables: int, probes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = matrix(batch.column("vector"))
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            for table in range(tables):
                found = axes(vectors, table, probes)
                rows = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(found.size, table, np.int32)), pa.array(found.ravel().astype(np.int32)),
                        batch.column("vec_id").take(rows), batch.column("vector").take(rows),
                    ],
                    names=["table", "axis", "vec_id", "vector"],
                )

    return find


def _scored(count: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked, given = batch.column("queries")[row].values, batch.column("candidates")[row].values
                ids = given.field("vec_id").to_numpy()
                queries, others = matrix(asked.field("vector")), matrix(given.field("vector"))
                at, best = top(queries @ others.T, ids, count)
                # Summed pair by pair, a score doesn't depend on the block that holds the pair.
                scores = np.einsum("ij,ij->i", queries[at], others[best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked.field("vec_id").to_numpy()[at]), pa.array(ids[best]), pa.array(scores)],
                    names=["query_id", "vec_id", "score"],
                )

    return find


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            scores = np.einsum("ij,ij->i", matrix(batch.column("of")), matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id"), batch.column("vec_id"), pa.array(scores)],
                names=["query_id", "vec_id", "score"],
            )


def _best(found: DataFrame, count: int) -> DataFrame:
    """Each query's best ``count`` of pairs that several tables may have found."""
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), count)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, tables: int = 10, probes: int = 32
) -> DataFrame:
    """Each query's ``count`` nearest vectors found, by largest inner product.

    Both tables need ``vec_id`` (long) and ``vector`` (array of numbers); other
    columns are ignored. A query doesn't find the vector with its own id.
    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.
    More ``tables`` or ``probes`` find more of the true neighbours and cost in
    proportion. Vectors are hashed by direction, so the result is best where
    their lengths are alike.

    Null, empty and zero vectors and those with null or non-finite components take
    no part. A query only meets vectors of its own length. Copies of one vector
    are all found, in order of id. Rows without an id are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("vector")).where("vec_id is not null")
        return rows.where(all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    return by_length(usable(vectors), usable(queries), lambda given, asked, _: _nearest(given, asked, count, tables, probes))


def _nearest(vectors: DataFrame, queries: DataFrame, count: int, tables: int, probes: int) -> DataFrame:
    """The search among usable vectors of one length."""
    kind = f"vec_id long, vector {vectors.schema['vector'].dataType.simpleString()}"
    # One more than asked for, as a query's own row may be among them.
    kept = saved(first_copies(vectors, count + 1), "vectors")
    asked = saved(queries.withColumn("content", content(F.col("vector"))), "queries")
    searched = first_copies(asked.select("vec_id", "vector"), 1)
    keys = ["table", "axis"]
    given = in_blocks(kept.mapInArrow(_hashed(tables, 1), f"table int, axis int, {kind}"), keys, CANDIDATES, "candidates")
    probing = in_blocks(
        searched.mapInArrow(_hashed(tables, probes), f"table int, axis int, {kind}"), keys, QUERIES, "queries"
    )
    pairs = "query_id long, vec_id long, score double"
    best = saved(_best(probing.join(shuffled(given), keys).mapInArrow(_scored(count + 1), pairs), count + 1), "found-neighbours")
    # Queries that found too few are compared with all vectors.
    enough = best.where(F.col("rank") > count).select(F.col("query_id").alias("_done"))
    short = saved(searched.join(shuffled(enough), F.col("vec_id") == F.col("_done"), "left_anti"), "short-queries")
    if not short.isEmpty():
        slot = F.pmod(F.xxhash64("vec_id"), F.lit(SLOTS))
        every = in_blocks(kept.withColumn("slot", slot), ["slot"], CANDIDATES, "candidates")
        asking = in_blocks(short, [], QUERIES, "queries").withColumn(
            "slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long")))
        )
        more = asking.join(shuffled(every), "slot").mapInArrow(_scored(count + 1), pairs)
        best = _best(best.select("query_id", "vec_id", "score").union(more), count + 1)
    # An id may stand for several rows, and each of them counts.
    exact = best.select("query_id", "vec_id").join(shuffled(kept), "vec_id").join(
        shuffled(searched.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("of"))), "query_id"
    ).select("query_id", "vec_id", "vector", "of")
    best = ranked(exact.mapInArrow(_exact, pairs), count + 1)
    # Equal queries were searched once; each now gets the result, without itself.
    leaders = searched.select(F.col("vec_id").alias("query_id"), content(F.col("vector")).alias("content"))
    everyone = best.join(shuffled(leaders), "query_id").drop("query_id").join(
        shuffled(asked.select(F.col("vec_id").alias("query_id"), "content")), "content"
    ).where(F.col("query_id") != F.col("vec_id"))
    return ranked(everyone, count)
