"""Link documents that share most of their word n-grams.

An exact similarity join by Jaccard overlap of shingle sets, without comparing
all documents:

* All shingles are put in one order, rare ones first. Two sets that overlap
  enough share a shingle among the first fifth of the larger one, so only those
  are shuffled. Documents of one such shingle and of one size band form a tile;
  bands overlap so that every pair of possible sizes meets.
* Pairs of a tile are tested by bitmap signatures. Bits set in only one of two
  bitmaps count elements that the other set lacks, which bounds the overlap from
  above.
* The pairs left are decided by intersecting their sorted sets.

Documents with equal sets are one node from the start. In each tile, neighbours in
one of a few shuffled orders are compared first, and each document with the one
that shares most tiles with others: a copy with few changes, which is like most of
its group. Nearly all of a large group connects this way, at a cost that grows with
the number of rows. Only tiles whose documents aren't connected by then are compared
further, only across components, and with the bitmaps tested inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import GOLDEN, Words, mix, row_groups, starts_within, text_buffer, window_ids
from recordflow.operators.graphs import components
from recordflow.session import saved

#: Bytes of text whose shingles are made at a time; they take up to 40 times as much memory.
SET_BYTES = 1 << 18

#: Counters of the sketch that ranks shingles by how common they are.
COUNTERS = 1 << 16

#: Bits of the smallest signature; larger sets have at least two bits per shingle.
SIGNATURE_BITS = 512

#: Numbers of 64 bits that hold the smallest signature.
MARKS = [f"mark_{i}" for i in range(SIGNATURE_BITS // 64)]

#: Different orders in which tiles are put to find neighbours and middles.
ORDERS = 16

#: Bits of the filter that tells which sets must be built for pairs.
FILTER_BITS = 1 << 23

#: Sets that a task remembers so as to send equal ones once.
REMEMBERED = 500_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, end to end and sorted, and where each text's begin.

    Words are compared with A-Z in lower case. A text of fewer than ``length``
    words has all of them as its one shingle; one without words has none.
    """
    words = Words(data, offsets, fold_case=True)
    starts, text = starts_within(words.first, length)
    ids = [window_ids(words.ids, length)[starts]]
    texts = [text]
    counts = words.counts()
    for short in range(1, length):
        few = np.flatnonzero(counts == short)
        if len(few):
            ids.append(mix(window_ids(words.ids, short)[words.first[few]], np.full(len(few), short, np.uint64)))
            texts.append(few)
    ids, texts = np.concatenate(ids), np.concatenate(texts)
    order = np.lexsort((ids, texts))
    ids, texts = ids[order], texts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (texts[1:] != texts[:-1])
    return ids[new], np.searchsorted(texts[new], np.arange(len(offsets)))


def _counted(length: int):
    """Documents -> how many sets hold shingles of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets, SET_BYTES):
                ids, _ = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], length)
                total += np.bincount((ids >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "sets"])

    return count


def _commonness(counts: np.ndarray) -> np.ndarray:
    """A level for each counter: 0 for those near the median, more for those well above it."""
    usual = float(np.median(counts))
    above = (counts - usual) / (4 * usual**0.5 + 4)
    return np.where(above < 1, 0, 1 + np.log2(np.maximum(above, 1))).astype(np.uint64)


def _coded(ids: np.ndarray, first: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Shingles as numbers whose order puts rare ones first, sorted within each text."""
    codes = (levels[(ids >> np.uint64(48)).astype(np.int64)] << np.uint64(57)) | ((ids * GOLDEN) >> np.uint64(7))
    return codes[np.lexsort((codes, np.repeat(np.arange(len(first) - 1), np.diff(first))))]


def _nodes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One fingerprint per set."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes, np.full(len(codes), GOLDEN)), out=total[1:])
    return (total[first[1:]] - total[first[:-1]]).view(np.int64)


def _fresh(nodes: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which sets a task meets for the first time, as far as it remembers."""
    fresh = np.zeros(len(nodes), bool)
    for at, node in enumerate(nodes.tolist()):
        if node not in seen:
            seen.add(node)
            fresh[at] = True
    if len(seen) > REMEMBERED:
        seen.clear()
    return fresh


def _signatures(codes: np.ndarray, first: np.ndarray) -> pa.Array:
    """A bitmap per set, with a bit for each shingle's remainder by the bitmap's length.

    Lengths are powers of two, so a longer bitmap folds onto a shorter one.
    """
    sizes = np.diff(first)
    bits = SIGNATURE_BITS << np.ceil(np.log2(np.maximum(2 * sizes / SIGNATURE_BITS, 1))).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(bits)])
    marked = np.zeros(begin[-1], bool)
    marked[np.repeat(begin[:-1], sizes) + (codes % np.repeat(bits, sizes).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(np.packbits(marked))]
    )


def _leading(length: int, percent: int, levels: np.ndarray):
    """Documents -> the leading shingles of each set, once per task for equal sets."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets, SET_BYTES):
                ids, first = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], length)
                codes = _coded(ids, first, levels)
                nodes, sizes = _nodes(codes, first), np.diff(first)
                fresh = _fresh(nodes, seen)
                text = np.repeat(np.arange(len(sizes)), sizes)
                rest = sizes[text] - (np.arange(len(codes)) - first[:-1][text])
                keep = fresh[text] & (100 * rest >= percent * sizes[text])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(codes[keep].view(np.int64)), pa.array(nodes[text[keep]]),
                        pa.array(sizes[text[keep]].astype(np.int32)), pa.array(rest[keep].astype(np.int32)),
                    ],
                    names=["shingle", "node", "size", "rest"],
                )

    return find


def _profiles(length: int, levels: np.ndarray, id_type: pa.DataType):
    """Documents -> size, node and signature of each set; no node for an empty one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets, SET_BYTES):
                ids, first = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], length)
                codes, sizes = _coded(ids, first, levels), np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(low, high - low).cast(id_type), pa.array(sizes),
                        pa.array(_nodes(codes, first), mask=sizes == 0), _signatures(codes, first),
                    ],
                    names=["doc_id", "n_shingles", "node", "signature"],
                )

    return find


def _sets(length: int, levels: np.ndarray, wanted: np.ndarray):
    """Documents -> node and sorted set of those that the filter ``wanted`` lets through.

    A task sends equal sets once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets, SET_BYTES):
                ids, first = shingle_sets(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], length)
                codes = _coded(ids, first, levels)
                nodes = _nodes(codes, first)
                bit = nodes & (FILTER_BITS - 1)
                keep = (wanted[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1
                keep[keep] = _fresh(nodes[keep], seen)
                sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes), sets], names=["node", "shingles"]).filter(pa.array(keep))

    return find


def _filter(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for each of ``nodes``.

    It may let others through as well, which costs time but changes no result.
    """
    out = np.zeros(FILTER_BITS >> 6, np.uint64)
    bit = F.col("node").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = nodes.select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(node & 63L as int))").alias("bit"))
    for row in words.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect():  # at most FILTER_BITS / 64 rows
        out[row["at"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
    return out


def _only_in_one(a: list[bytes], b: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of bitmaps, the bits set in the first only and in the second only."""
    out = np.zeros((2, len(a)), np.int64)
    lengths = np.array([[len(x), len(y)] for x, y in zip(a, b)])
    for sizes in np.unique(lengths, axis=0):
        at = np.flatnonzero((lengths == sizes).all(1))
        short = int(sizes.min())
        x, y = (
            np.bitwise_or.reduce(np.frombuffer(b"".join([side[i] for i in at]), np.uint8).reshape(len(at), -1, short), 1)
            for side in (a, b)
        )
        out[0, at], out[1, at] = (np.bitwise_count(d).sum(1, dtype=np.int64) for d in (x & ~y, y & ~x))
    return out[0], out[1]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes with signatures -> the signatures folded to the shortest length, as numbers."""
    for batch in batches:
        folded = [
            np.bitwise_or.reduce(np.frombuffer(bits, np.int64).reshape(-1, len(MARKS)), 0)
            for bits in batch.column("signature").to_pylist()
        ]
        columns = np.array(folded, np.int64).reshape(-1, len(MARKS)).T
        yield pa.RecordBatch.from_arrays([batch.column("node"), *map(pa.array, columns)], names=["node", *MARKS])


def _possible(percent: int):
    """Pairs with signatures -> those whose overlap can still be large enough."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                only_a, only_b = _only_in_one(*(batch.column(f"signature_{side}").to_pylist() for side in "ab"))
                sizes_a, sizes_b = (batch.column(f"size_{side}").to_numpy() for side in "ab")
                most = np.minimum(sizes_a - only_a, sizes_b - only_b)
                keep = pa.array((100 + percent) * most >= percent * (sizes_a + sizes_b))
                yield batch.select(["a", "b"]).filter(keep)

    return find


def _linked(percent: int):
    """Pairs with sets -> those that overlap enough."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append((100 + percent) * common >= percent * (len(a) + len(b)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return find


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles overlap by ``percent`` or more.

    Two documents are linked if their common shingles make up at least ``percent``
    of those in either. Returns ``doc_id, n_shingles, component_id``: the size of a
    document's set and the smallest ``doc_id`` that links lead to, itself included.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts
    and those without words have no shingles and stay alone. Equal sets are linked,
    repeated rows included. Rows without a ``doc_id`` take part, and a component of
    only such rows has a null id.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema["doc_id"].dataType
    name, arrow = kind.simpleString(), to_arrow_type(kind)
    docs = docs.select("doc_id", "text")
    counts = np.zeros(COUNTERS, np.int64)
    for row in docs.select("text").mapInArrow(_counted(length), "counter long, sets long").groupBy("counter").agg(
        F.sum("sets").alias("sets")
    ).collect():  # at most COUNTERS rows
        counts[row.counter] = row.sets
    levels = _commonness(counts)
    profiles = saved(
        docs.mapInArrow(_profiles(length, levels, arrow), f"doc_id {name}, n_shingles long, node long, signature binary"),
        "set-profiles",
    )
    leading = docs.select("text").mapInArrow(
        _leading(length, percent, levels), "shingle long, node long, size int, rest int"
    )
    # All of this is dealt out by shingle once. A shingle seen in one set only can't link anything.
    together = Window.partitionBy("shingle")
    shared = leading.withColumn("least", F.min("node").over(together)).withColumn("most", F.max("node").over(together))
    shared = shared.where("least < most").drop("least", "most").distinct()
    own = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9).cast("int")
    tile = Window.partitionBy("shingle", "band")
    shuffled = F.xxhash64("node", F.pmod("shingle", F.lit(ORDERS)))
    order = tile.orderBy(shuffled, "node")
    # What follows a common shingle in both sets bounds what else they can share.
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("size_a") + F.col("size_b"))
    before = {f"{c}_a": F.lag(c).over(order) for c in ("node", "size", "rest")}
    tiles = (
        shared.withColumn("own", own).withColumn("band", F.explode(F.array("own", F.col("own") + 1)))
        .withColumn("members", F.count("*").over(tile)).withColumn("top", F.max("own").over(tile))
        # Without a set of its own band, a tile repeats part of the one before.
        .where("members > 1 and top = band")
        .withColumns(before).withColumns({"size_b": F.col("size"), "rest_b": F.col("rest")})
        .withColumn("neighbour", F.when(enough, F.col("node_a")))
        .where("members > 2 or neighbour is not null")
    )
    tiles = saved(tiles.select("shingle", "band", "node", "size", "rest", "members", "neighbour"), "tiles")

    def named(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()

    # Two documents alone in a tile are neighbours, which settles them.
    crowded = tiles.where("members > 2").drop("members", "neighbour")
    shares = crowded.groupBy(F.col("node").alias("_node")).agg(F.count("*").alias("shares"))
    ranked = crowded.join(shares, F.col("node") == F.col("_node")).withColumn(
        "weight", F.col("shares") * (4096 + F.pmod(shuffled, F.lit(1024)))
    )
    middles = ranked.groupBy("shingle", "band").agg(F.max(F.struct("weight", "node"))["node"].alias("middle"))
    near = named(
        tiles.where("neighbour is not null").select(F.col("neighbour").alias("a"), F.col("node").alias("b"))
        .union(crowded.join(middles, ["shingle", "band"]).select(F.col("middle").alias("a"), F.col("node").alias("b")))
    )
    signatures = saved(
        profiles.where("node is not null").groupBy("node").agg(
            F.first("n_shingles").alias("size"), F.first("signature").alias("signature")
        ),
        "set-signatures",
    )

    def sides(pairs: DataFrame, of: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(of.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs that are linked. Only sets that the signatures leave in doubt are built."""
        possible = saved(
            sides(pairs, signatures, "size", "signature").mapInArrow(_possible(percent), "a long, b long"), "possible-pairs"
        )
        wanted = _filter(possible.select(F.col("a").alias("node")).union(possible.select("b")))
        sets = docs.select("text").mapInArrow(_sets(length, levels, wanted), "node long, shingles array<long>")
        sets = sets.groupBy("node").agg(F.first("shingles").alias("shingles"))
        return sides(possible, sets, "shingles").mapInArrow(_linked(percent), "a long, b long")

    links = saved(checked(near), "set-links")
    parts = components(links)

    def with_part(rows: DataFrame, parts: DataFrame) -> DataFrame:
        parts = parts.select(F.col("node").alias("_node"), "component")
        return rows.join(parts, F.col("node") == F.col("_node"), "left").withColumn(
            "component", F.coalesce("component", "node")
        ).drop("_node")

    tiles = with_part(crowded, parts)
    apart = tiles.groupBy(F.col("shingle").alias("_shingle"), F.col("band").alias("_band")).agg(
        F.min("component").alias("main"), F.max("component").alias("last")
    ).where("last > main").drop("last")
    mixed = saved(
        tiles.join(apart, (F.col("shingle") == F.col("_shingle")) & (F.col("band") == F.col("_band"))).drop("_shingle", "_band"),
        "mixed-tiles",
    )
    members = mixed.select("node").distinct()
    marks = members.join(signatures.select("node", "signature"), "node").mapInArrow(
        _marks, ", ".join(f"{c} long" for c in ["node", *MARKS])
    )
    mixed = mixed.join(marks, "node")

    def side(rows: DataFrame, name: str) -> DataFrame:
        renamed = {c: f"{c}_{name}" for c in ("size", "rest", "component", *MARKS)}
        return rows.drop("main").withColumnsRenamed(renamed | {"node": name})

    def lacking(one: str, other: str) -> Column:
        """At least so many shingles of one set aren't in the other."""
        return sum(F.bit_count(F.col(f"{m}_{one}").bitwiseAND(F.bitwise_not(f"{m}_{other}"))) for m in MARKS)

    most = F.least(F.col("size_a") - lacking("a", "b"), F.col("size_b") - lacking("b", "a"))
    alike = (100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b"))
    across = side(mixed.where("component > main"), "a").join(side(mixed, "b"), ["shingle", "band"])
    across = across.where("component_a > component_b").where(enough).where(alike)
    more = saved(checked(named(across)), "set-links")
    parts = components(links.union(more))
    grouped = with_part(profiles.drop("signature"), parts)
    least = grouped.where("component is not null").groupBy(F.col("component").alias("_part")).agg(
        F.min("doc_id").alias("component_id")
    )
    return grouped.join(least, F.col("component") == F.col("_part"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
