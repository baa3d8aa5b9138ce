"""Remove long byte strings that occur more than once in a corpus.

The method is bucket-pointer refinement. A position first falls into the
bucket of the 8 bytes that follow it. Buckets are then refined by pairing a
position's bucket with that of a later offset: 8 bytes become 16, 32, and so
on to 256 and then the full length, and each step reuses the identifiers that
the last one gave to all positions. A bucket's identifier is a fingerprint of
its string, so refining needs no sort; only the question which buckets hold
several positions does, and Spark answers it.

Asking that for every byte would shuffle many times the corpus. So each
window names one 256-byte string inside it, by a rule that depends on its
bytes alone, and neighbouring windows that name the same one travel as one
run:

1. A named string that occurs once rules out its whole run.
2. If the run's whole stretch of text occurs again, all its windows repeat.
3. Only windows of the runs left, at the edges of repeats, are compared
   one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import (
    PIECE_BYTES, covered, document_row, mix, row_groups, sliding_min, starts_within, text_buffer, window_ids,
)
from recordflow.session import saved

#: Length of the string by which a window is first compared.
ANCHOR = 256

#: Low bits of a sort key that hold a position; a piece is shorter than this.
PLACE_BITS = np.uint64(24)
PLACE = np.uint64((1 << 24) - 1)


def _parts(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of the buffer in which every window lies whole exactly once.

    Yields the piece's bytes (from, to), the bounds of its texts inside it and
    where in its text a piece begins. Very long texts are cut into overlapping
    pieces.
    """
    for low, high in row_groups(offsets):
        begin, end = int(offsets[low]), int(offsets[high])
        if high - low > 1 or end - begin <= 2 * PIECE_BYTES:
            yield low, begin, end, offsets[low:high + 1] - begin, 0
            continue
        for at in range(begin, end - length + 1, PIECE_BYTES):
            to = min(at + PIECE_BYTES + length - 1, end)
            yield low, at, to, np.array([0, to - at]), at - begin


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes that follow each position, as one number."""
    ids = data.astype(np.uint64)
    for width in (1, 2, 4):
        ids = ids[:-width] | (ids[width:] << np.uint64(8 * width))
    return ids


def _runs(length: int, id_type: pa.DataType):
    """Batches of documents -> runs of windows that name the same string."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, begin, end, bounds, shift in _parts(offsets, length):
                starts, text = starts_within(bounds, length)
                if not len(starts):
                    continue
                anchors = window_ids(_grams(data[begin:end]), ANCHOR, 8)
                whole = window_ids(anchors, length, ANCHOR)
                keys = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
                named = (sliding_min(keys, length - ANCHOR + 1)[starts] & PLACE).astype(np.int64)
                new = np.ones(len(starts), bool)
                new[1:] = (named[1:] != named[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts)) - 1
                a, b, at = starts[first], starts[last], named[first]
                stretch = mix(mix(whole[a], whole[b]), ((at - a) * length + b - a).astype(np.uint64))
                place = a - bounds[:-1][text[first]] + shift
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_document").take(pa.array(text[first] + low)).cast(id_type),
                        pa.array(anchors[at].view(np.int64)), pa.array(stretch.view(np.int64)),
                        pa.array(place), pa.array((b - a + 1).astype(np.int32)),
                    ],
                    names=["_document", "anchor", "stretch", "place", "windows"],
                )

    return find


def _single(length: int, id_type: pa.DataType):
    """Documents with their undecided runs -> one row per window of those runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for row, runs in enumerate(batch.column("open_runs").to_pylist()):
                text = data[offsets[row]:offsets[row + 1]]
                for run in runs:
                    place, count = run["place"], run["windows"]
                    ids = window_ids(_grams(text[place:place + count + length - 1]), ANCHOR, 8)
                    ids = window_ids(ids, length, ANCHOR)
                    yield run, batch.column("_document")[row].as_py(), ids

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            counts = [len(ids) for _, _, ids in held]
            spread = pa.array(np.repeat(np.arange(len(held)), counts))
            starts = np.concatenate([run["place"] + np.arange(len(ids)) for run, _, ids in held])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([doc for _, doc, _ in held], id_type).take(spread),
                    pa.array([run["anchor"] for run, _, _ in held], pa.int64()).take(spread),
                    pa.array(np.concatenate([ids for _, _, ids in held]).view(np.int64)),
                    pa.array(starts.astype(np.int64)),
                ],
                names=["_document", "anchor", "window_id", "place"],
            )

        for item in find(batches):
            held.append(item)
            size += len(item[2])
            if size >= 200_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return packed


def _cut(length: int, schema: pa.Schema):
    """Documents with their repeated windows -> the bytes that stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            runs, singles = batch.column("repeated_runs"), batch.column("repeated_windows")
            for low, high in row_groups(offsets):
                kept, spans = [], []
                for row in range(low, high):
                    text = data[offsets[row]:offsets[row + 1]]
                    found = runs[row].as_py() or []
                    single = singles[row].values
                    single = single.to_numpy() if single is not None else np.zeros(0, np.int64)
                    if not found and not len(single):
                        kept.append(text.tobytes())
                        spans.append([])
                        continue
                    begin = np.append(np.array([r["place"] for r in found], np.int64), single)
                    end = begin + length
                    end[:len(found)] += np.array([r["windows"] - 1 for r in found], np.int64)
                    gone = covered(len(text), begin, end)
                    kept.append(text[~gone].tobytes())
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                    spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                part = batch.slice(low, high - low)
                new = {"kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, schema.field("removed").type)}
                yield pa.RecordBatch.from_arrays(
                    [new[f.name] if f.name in new else part.column(f.name).cast(f.type) for f in schema],
                    schema=schema,
                )

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that occurs elsewhere too.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through. Texts
    count as UTF-8 bytes, and strings are judged on the input: every copy goes,
    also within one document, overlapping ones included. Adds ``kept`` (binary,
    as a cut may split a character) and ``removed`` (the removed runs, as byte
    positions); columns of these names are replaced.

    A null or empty text, or one shorter than ``length``, loses nothing; a null
    ``kept`` never occurs. Each row counts as a document, also under a repeated
    ``doc_id``: equal texts lose all their long strings.
    """
    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

    if length < ANCHOR + 1:
        raise ValueError(f"length must be over {ANCHOR}")
    docs = docs.drop("kept", "removed")
    docs = docs.withColumn("_document", document_row(docs))
    kind = docs.schema["_document"].dataType
    name, arrow = kind.simpleString(), to_arrow_type(kind)
    runs = docs.select("_document", "text").mapInArrow(
        _runs(length, arrow), f"_document {name}, anchor long, stretch long, place long, windows int"
    )
    same = Window.partitionBy("anchor", "stretch")
    runs = saved(
        runs.withColumn("copies", F.count("*").over(same))
        .withColumn("leads", F.row_number().over(same.orderBy("_document", "place")) == 1)
        .withColumn("total", F.count("*").over(Window.partitionBy("anchor")))
        .where("total > 1")
        .withColumn("whole", F.col("copies") > 1)
        # One copy of a whole stretch speaks for the others when odd ones are compared with it.
        .withColumn("open", ~F.col("whole") | (F.col("leads") & (F.col("total") > F.col("copies"))))
        .select("_document", "anchor", "place", "windows", "whole", "open"),
        "repeated-runs",
    )
    gathered = F.collect_list(F.struct("anchor", "place", "windows"))
    left = runs.where("open").groupBy("_document").agg(gathered.alias("open_runs"))
    windows = docs.join(left, "_document")
    windows = windows.mapInArrow(
        _single(length, arrow), f"_document {name}, anchor long, window_id long, place long"
    )
    singles = (
        windows.withColumn("copies", F.count("*").over(Window.partitionBy("anchor", "window_id")))
        .where("copies > 1")
        .groupBy("_document").agg(F.collect_list("place").alias("repeated_windows"))
    )
    whole = runs.where("whole").groupBy("_document").agg(
        F.collect_list(F.struct("place", "windows")).alias("repeated_runs")
    )
    both = docs.join(whole, "_document", "left").join(singles, "_document", "left")
    out = docs.drop("_document").withColumns({
        "kept": F.lit(None).cast("binary"),
        "removed": F.lit(None).cast("array<struct<start:bigint,end:bigint>>"),
    }).schema
    return both.mapInArrow(_cut(length, to_arrow_schema(out)), out)
