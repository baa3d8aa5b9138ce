"""Remove passages that an earlier document already holds.

The method is a difference cover. Word positions are numbered from each
document's start, and only those whose remainder by ``PERIOD`` lies in
``COVER`` are hashed. Any two remainders have a common shift into the cover,
so wherever two documents share a long enough passage, some pair of aligned
positions inside it is hashed in both. Such shared anchors are then extended:
every full window that can hold one is compared by itself.

This hashes under a fifth of the positions in the first step, and in the
second only the windows near shared anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import (
    SILVER, Words, covered, document_row, row_groups, starts_within, text_buffer, window_ids,
)
from recordflow.session import saved

#: A perfect difference set: every non-zero remainder by 31 is the difference of one pair.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)


def _anchors(window: int, id_type: pa.DataType):
    """Documents -> fingerprints of the shorter windows at cover positions."""
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets):
                words = Words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                starts, text = starts_within(words.first, window - PERIOD + 1)
                place = starts - words.first[text]
                keep = in_cover[place % PERIOD] & (words.counts()[text] >= window)
                starts, text, place = starts[keep], text[keep], place[keep]
                ids = window_ids(words.ids, window - PERIOD + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_document").take(pa.array(text + low)).cast(id_type),
                        pa.array(ids[starts].view(np.int64)), pa.array(place.astype(np.int32)),
                    ],
                    names=["_document", "anchor", "place"],
                )

    return find


def _windows(window: int, id_type: pa.DataType):
    """Documents with their shared anchors -> every window that holds one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            places = batch.column("anchor_places")
            for low, high in row_groups(offsets):
                words = Words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
                part = places.slice(low, high - low)
                at = part.flatten().to_numpy() + np.repeat(words.first[:-1], part.value_lengths().to_numpy())
                starts, text = starts_within(words.first, window)
                near = covered(len(words.ids), np.maximum(at - PERIOD + 1, 0), at + 1)
                starts, text = starts[near[starts]], text[near[starts]]
                ids = window_ids(words.ids, window)[starts]
                # A second fingerprint keeps chance matches out of very large corpora.
                check = window_ids(words.ids * SILVER, window)[starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("_document").take(pa.array(text + low)).cast(id_type),
                        pa.array(ids.view(np.int64)), pa.array((check >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                        pa.array((starts - words.first[text]).astype(np.int32)),
                    ],
                    names=["_document", "window_id", "check", "place"],
                )

    return find


def _without(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked as gone and the white space after them."""
    words = Words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    stay = np.ones(len(text), bool)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2)
    begin = np.append(words.begin, len(text))
    for a, b in edges.tolist():
        stay[begin[a]:begin[b]] = False
    return np.frombuffer(text, np.uint8)[stay].tobytes()


def _cut(window: int, joined: bool, schema: pa.Schema):
    """Documents with their repeated windows -> the words that stay."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            repeated, nulls = batch.column("repeated_windows"), batch.column("text").is_null()
            for low, high in row_groups(offsets):
                texts, total, removed = [], [], []
                for row in range(low, high):
                    text = data[offsets[row]:offsets[row + 1]].tobytes()
                    words = text.split()  # bytes split at exactly the six ASCII white spaces
                    starts = repeated[row].values
                    total.append(len(words))
                    if starts is None or not len(starts):
                        removed.append(0)
                        texts.append(None if nulls[row].as_py() else b" ".join(words) if joined else text)
                        continue
                    starts = starts.to_numpy()
                    gone = covered(len(words), starts, starts + window)
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join(compress(words, ~gone)) if joined else _without(text, gone))
                part = batch.slice(low, high - low)
                new = {
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                }
                yield pa.RecordBatch.from_arrays(
                    [new[f.name].cast(f.type) if f.name in new else part.column(f.name).cast(f.type) for f in schema],
                    schema=schema,
                )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 50, joined: bool = False) -> DataFrame:
    """Cut every word covered by ``window`` words that also start in an earlier document.

    Earlier means a smaller ``doc_id``, so a passage stays where it first
    occurs, and repeats inside one document stay. Words are runs of anything
    but ASCII white space, compared unchanged and judged on the input. ``docs``
    needs ``doc_id`` and ``text``; other columns pass through. ``text`` comes
    back without the cut words, and with its other white space as it was, or
    with one space between words if ``joined``. Adds ``n_words`` (before) and
    ``n_removed``; columns of these names are replaced.

    A null text stays null with no words; texts of fewer than ``window`` words
    lose nothing. Documents without a ``doc_id`` count as the last ones. Rows under one
    ``doc_id`` are neither earlier nor later than each other, whatever their texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    docs = docs.withColumn("_document", document_row(docs))
    kind = docs.schema["_document"].dataType
    name, arrow = kind.simpleString(), to_arrow_type(kind)
    same = Window.partitionBy("anchor")
    anchors = docs.select("_document", "text").mapInArrow(
        _anchors(window, arrow), f"_document {name}, anchor long, place int"
    )
    shared = saved(
        anchors.withColumn("least", F.min("_document.key").over(same)).withColumn("most", F.max("_document.key").over(same))
        .where("least < most")
        .groupBy("_document").agg(F.collect_list("place").alias("anchor_places")),
        "shared-anchors",
    )
    windows = docs.join(shared, "_document").mapInArrow(
        _windows(window, arrow), f"_document {name}, window_id long, check int, place int"
    )
    repeated = (
        windows.withColumn("least", F.min("_document.key").over(Window.partitionBy("window_id", "check")))
        .where("least < _document.key")
        .groupBy("_document").agg(F.collect_list("place").alias("repeated_windows"))
    )
    out = docs.drop("_document").withColumns({"n_words": F.lit(None).cast("long"), "n_removed": F.lit(None).cast("long")}).schema
    both = docs.join(repeated, "_document", "left")
    return both.mapInArrow(_cut(window, joined, to_arrow_schema(out)), out)
