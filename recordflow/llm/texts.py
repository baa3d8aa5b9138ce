"""Fingerprints of bytes and words, computed on whole Arrow batches.

The operators hand Spark's Arrow batches to these helpers inside
``mapInArrow``. A batch's texts already lie end to end in one buffer, so
fingerprints of every position are a few vector operations, with no work per
character in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text taken at a time. Vectors of 8 bytes per position stay small, which
#: matters as a worker keeps most of the memory that it once needed.
PIECE_BYTES = 256 << 10

#: Multipliers of the fingerprints: large odd numbers with mixed bits.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SILVER = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)

#: The bytes that end a word: space, and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def document_key(docs: DataFrame) -> Column:
    """``doc_id``, or for a row without one a stand-in made of its text.

    Stand-ins sort after real ids (for numbers, after those under 2 ** 62), so
    such rows count as the last documents, and equal texts among them as one.
    """
    if docs.schema["doc_id"].dataType.simpleString() == "string":
        return F.coalesce("doc_id", F.concat(F.lit("\U0010ffff"), F.hex(F.xxhash64("text"))))
    late = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), late)


def document_row(docs: DataFrame) -> Column:
    """What names a row's text: its ``key``, which gives the order, and a hash of its ``content``.

    Different texts under one id stay apart; equal ones count as one.
    """
    return F.struct(document_key(docs).alias("key"), F.hash("text").alias("content"))


class WordCache(dict):
    """Results of ``work`` for short words, found when first asked for.

    Longer ones are worked out each time, so that the number of words bounds the
    memory. A full cache starts anew.
    """

    def __init__(self, work: Callable[[str], object], most: int, longest: int = 32):
        super().__init__()
        self.work, self.most, self.longest = work, most, longest

    def __missing__(self, word: str):
        result = self.work(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = result
        return result


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and each text's offset.

    A null text is as long as an empty one.
    """
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def row_groups(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into runs of about ``size`` bytes; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of the pair (a, b), element by element."""
    x = a * GOLDEN
    x ^= x >> SHIFT
    x += b
    x *= SILVER
    x ^= x >> SHIFT
    return x


def window_ids(ids: np.ndarray, length: int, known: int = 1) -> np.ndarray:
    """Identifiers of all windows of ``length`` from those of length ``known``.

    An identifier of twice the length pairs the one at a position with the one
    where the first ends; the last step may overlap.
    """
    while known * 2 <= length:
        if len(ids) <= known:
            return ids[:0]
        ids = mix(ids[:-known], ids[known:])
        known *= 2
    rest = length - known
    if rest:
        ids = mix(ids[:-rest], ids[rest:]) if len(ids) > rest else ids[:0]
    return ids


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _powers(count: int, base: int = 0x5851F42D4C957F2D) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of a run of texts: maximal runs of bytes that aren't white space.

    ``ids`` holds a fingerprint per word, ``begin`` and ``end`` its bytes in the
    buffer, and ``first`` the index of each text's first word (one more than
    there are texts).
    """

    _pow = _powers(0)
    _inv = _powers(0)

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False):
        size = len(data)
        gap = np.ones(size + 1, bool)
        gap[:-1] = IS_SPACE[data]
        edge = np.zeros(size + 1, bool)  # a text's first byte starts a word unless it is white space
        edge[offsets[:-1]] = True
        before = np.ones(size + 1, bool)
        before[1:] = gap[:-1]
        self.begin = np.flatnonzero(~gap & (before | edge))
        after = np.zeros(size + 1, bool)
        after[:-1] = ~gap[:-1]
        ends = after[:-1] & (gap[1:] | edge[1:]) if size else np.zeros(0, bool)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, offsets)
        if fold_case:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        if len(Words._pow) < size:
            Words._pow = _powers(size + 1)
            Words._inv = _powers(size + 1, pow(0x5851F42D4C957F2D, -1, 1 << 64))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Words._pow[:size], out=total[1:])
        raw = (total[self.end] - total[self.begin]) * Words._inv[self.begin]
        self.ids = mix(raw, (self.end - self.begin).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def starts_within(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window start that fits in its text, and the text it belongs to.

    ``first`` holds the first element of each text, plus the end.
    """
    fits = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(len(fits)), fits)
    inside = np.arange(int(fits.sum())) - np.repeat(np.cumsum(fits) - fits, fits)
    return first[:-1][text] + inside, text


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` elements lie in any of the given ranges."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    return np.cumsum(edges[:-1]) > 0
