"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers spell a text out byte by byte, so their tokens can be compared
by where they end. Tasks do this with Arrow tables: token lists are flattened,
lengths are summed up text by text, and a join on text and end finds the places
where both tokenizers end a token. Between two such places lies a group, and
inside it every stretch between neighbouring ends links the two tokens that
cover it.

How many texts hold a link is counted over all texts: Arrow counts within a
task, Spark adds the partial counts up. Only the commonest links, of a bounded
number, travel to every task. The rest meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.byte_pairs import byte_pair_encoder
from recordflow.llm.texts import row_groups, text_buffer
from recordflow.llm.tokenizer import piece_encoder
from recordflow.session import saved

#: Links whose counts every task gets, at most (about 17 bytes each).
COMMON_LINKS = 250_000

#: Bytes of text aligned at a time; a longer text is aligned alone.
TEXT_BYTES = 1 << 20

#: Characters up to which the library itself finds a text's pieces. It is faster, but
#: needs memory for a whole text at once.
LIBRARY_TEXT = 4_000_000

#: Links counted at a time within a task.
LINKS_AT_ONCE = 4_000_000

#: Bits of a join key that hold the end; the text's number stands above them.
END_BITS = 40

#: Bits of a link that hold the second token; the first stands above them.
TOKEN_BITS = 32

ALIGNMENT = (
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<bigint>, times array<int>"
)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    bounds = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def _token_lists(lists: list[list[int]]) -> pa.ListArray:
    return pa.array(lists, pa.list_(pa.int32()))


def _ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """One row per token: a key of its text and its end there, and its id."""
    flat, text = tokens.flatten(), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(sizes.take(flat))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(tokens.offsets[:-1])
    end = pc.subtract(total, before.take(text))
    return pa.table({"at": pc.add(pc.shift_left(text.cast(pa.int64()), END_BITS), end), name: flat})


class TokenAligner:
    """Aligns lists of token ids, given the bytes of each id of both vocabularies."""

    def __init__(self, first: list[bytes], second: list[bytes]):
        self.bytes = [pa.array(vocabulary, pa.binary()) for vocabulary in (first, second)]
        self.sizes = [pc.binary_length(b).cast(pa.int64()) for b in self.bytes]
        self.digits = [pa.array(map(str, range(len(b))), pa.string()) for b in self.bytes]

    def spelled(self, tokens: pa.ListArray, which: int) -> pa.Array:
        """The joined bytes of each text's tokens."""
        parts = self.bytes[which].take(tokens.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, parts), b"")

    def align(self, first: list[list[int]], second: list[list[int]], texts: pa.Array) -> dict[str, pa.Array]:
        """The columns of ``ALIGNMENT``, for texts given as bytes.

        A text whose tokens spell anything else has no tokens.
        """
        a, b = _token_lists(first), _token_lists(second)
        same = pc.and_(pc.equal(self.spelled(a, 0), texts), pc.equal(self.spelled(b, 1), texts))
        if not pc.all(same).as_py():
            keep = same.to_pylist()
            a = _token_lists([ids if k else [] for ids, k in zip(first, keep)])
            b = _token_lists([ids if k else [] for ids, k in zip(second, keep)])
        rows = len(texts)
        ends = _ends(a, self.sizes[0], "a").join(
            _ends(b, self.sizes[1], "b"), "at", join_type="full outer", use_threads=False
        ).sort_by("at").combine_chunks()
        text = pc.shift_right(ends["at"], END_BITS).to_numpy()
        in_a, in_b = (ends[name].is_valid().to_numpy() for name in "ab")
        both = in_a & in_b
        per_text = np.bincount(text[both], minlength=rows)
        groups = [
            pc.binary_join(
                _lists(digits.take(tokens.flatten()), np.diff(np.cumsum(has)[both], prepend=0)), ","
            )
            for digits, tokens, has in zip(self.digits, (a, b), (in_a, in_b))
        ]
        links = pa.table({
            "text": text,
            "link": pc.add(
                pc.shift_left(pc.fill_null_backward(ends["a"]).cast(pa.int64()), TOKEN_BITS),
                pc.fill_null_backward(ends["b"]).cast(pa.int64()),
            ),
        })
        distinct = links.group_by(["text", "link"], use_threads=False).aggregate([([], "count_all")])
        distinct = distinct.sort_by([("text", "ascending"), ("link", "ascending")])
        held = np.bincount(distinct["text"].to_numpy(), minlength=rows)
        return {
            "n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b),
            "n_groups": pa.array(per_text), "n_links": pa.array(np.bincount(text, minlength=rows)),
            "groups": pc.binary_join(_lists(pc.binary_join_element_wise(*groups, "|"), per_text), ";"),
            "links": _lists(_one(distinct["link"]), held),
            "times": _lists(_one(distinct["count_all"]).cast(pa.int32()), held),
        }


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _align(byte_source: str, piece_model: bytes, schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        first, second = byte_pair_encoder(byte_source, specials=False), piece_encoder(piece_model)
        library = SentencePieceProcessor(model_proto=piece_model)
        aligner = TokenAligner(first.texts, second.texts)
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets, TEXT_BYTES):
                part = batch.slice(low, high - low)
                texts = [f" {text}" if text else "" for text in part.column("text").to_pylist()]
                new = aligner.align(
                    [first.encode(text) for text in texts],
                    [(library if len(text) <= LIBRARY_TEXT else second).encode(text[1:]) for text in texts],
                    pa.array([text.encode() for text in texts], pa.binary()),
                )
                yield pa.RecordBatch.from_arrays(
                    [(new[f.name] if f.name in new else part.column(f.name)).cast(f.type) for f in schema],
                    schema=schema,
                )

    return align


def _empty(columns: str) -> dict[str, Column]:
    fields = [part.strip().split(" ") for part in columns.split(",")]
    return {name: F.lit(None).cast(kind) for name, kind in fields}


def align_tokens(docs: DataFrame, byte_pair_path: str, piece_path: str) -> DataFrame:
    """Add to each document how the tokens of two tokenizers fit together.

    ``byte_pair_path`` names a byte-level tokenizer's JSON file, ``piece_path`` a
    merge-type SentencePiece model; the driver reads both. The first encodes the
    text with a space before it, which the second adds by itself. Special tokens are
    neither added nor recognised.

    Added columns, replacing any of the same name:

    * ``n_a``, ``n_b``: how many tokens each tokenizer makes;
    * ``n_groups``, ``groups``: the shortest stretches that both cut alike, as
      ``a1,a2|b1;a3|b2,b3`` with the ids of both;
    * ``n_links``: pairs of overlapping tokens, one of each tokenizer;
    * ``links``, ``times``: the distinct pairs of ids among them, packed as
      ``a << 32 | b``, and how often each occurs.

    A text that is null, empty, or spelled differently by its tokens (one with the
    character U+2581, which pieces use for a space) has no tokens: zeros, an empty
    string and empty lists.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(byte_pair_path, encoding="utf-8") as file:
        source = file.read()
    with open(piece_path, "rb") as file:
        model = file.read()
    added = _empty(ALIGNMENT)
    docs = docs.drop(*added)
    out = docs.withColumns(added).schema
    return docs.mapInArrow(_align(source, model, to_arrow_schema(out)), out)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        table = pa.table({"link": pa.chunked_array(parts, pa.int64())})
        counts = table.group_by("link", use_threads=False).aggregate([([], "count_all")])
        yield from counts.rename_columns(["link", "texts"]).to_batches()

    waiting: list[pa.Array] = []
    for batch in batches:
        waiting.append(batch.column("links").flatten())
        if sum(map(len, waiting)) >= LINKS_AT_ONCE:
            yield from counted(waiting)
            waiting = []
    yield from counted(waiting)


def count_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each link: ``link``, ``texts`` and ``best``.

    ``best`` marks a link that no other link of the same first token exceeds.
    Each row of ``aligned`` counts as a document of its own.
    """
    partial = aligned.select("links").mapInArrow(_count, "link bigint, texts bigint")
    counts = partial.groupBy("link").agg(F.sum("texts").alias("texts"))
    first = F.shiftright("link", TOKEN_BITS)
    highest = counts.groupBy(first.alias("_first")).agg(F.max("texts").alias("_highest"))
    return counts.join(highest, first == F.col("_first")).select(
        "link", "texts", (F.col("texts") == F.col("_highest")).alias("best")
    )


def _commonest(counts: DataFrame, most: int) -> DataFrame:
    """The links above the lowest count that at most ``most`` links reach."""
    step = F.floor(F.log2("texts") * 8)
    taken, bound = 0, math.inf
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
        taken += row.n
        if taken > most:
            break
        bound = row.step
    return counts.where(step >= F.lit(bound))


def _look_up(links: np.ndarray, texts: np.ndarray, best: np.ndarray, schema: pa.Schema):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            wanted = held.flatten().to_numpy()
            text = pc.list_parent_indices(held).to_numpy()
            at = np.minimum(np.searchsorted(links, wanted), max(len(links) - 1, 0))
            known = links[at] == wanted if len(links) else np.zeros(len(wanted), bool)
            rows, at, n = batch.num_rows, at[known], times[known]
            count_sum, n_best = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            np.add.at(count_sum, text[known], texts[at] * n)
            np.add.at(n_best, text[known], best[at] * n)
            left = np.bincount(text[~known], minlength=rows)
            new = {
                "count_sum": pa.array(count_sum), "n_best": pa.array(n_best),
                "links": _lists(pa.array(wanted[~known]), left), "times": _lists(pa.array(times[~known]), left),
            }
            yield pa.RecordBatch.from_arrays(
                [(new[f.name] if f.name in new else batch.column(f.name)).cast(f.type) for f in schema], schema=schema
            )

    return look_up


def weigh_links(aligned: DataFrame, counts: DataFrame, common: int = COMMON_LINKS) -> DataFrame:
    """Add to each row of ``aligned`` what the counts of its links come to.

    ``count_sum`` adds the count of every link, repeats included; ``n_best`` is how
    many links are the best of their first token. ``counts`` comes from
    ``count_links``. The counts of at most ``common`` links go to every task; rarer
    links are joined with theirs, so no link is shared by many rows there.
    ``counts`` is read more than once and should be a stored table. ``links`` and
    ``times`` are used up.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    table = _commonest(counts, common).select("link", "texts", "best").toArrow().sort_by("link")
    links, texts, best = (table[name].to_numpy() for name in ("link", "texts", "best"))
    rows = aligned.drop("count_sum", "n_best", "_row").withColumn("_row", F.monotonically_increasing_id())
    out = rows.withColumns(_empty("count_sum bigint, n_best bigint")).schema
    looked = saved(rows.mapInArrow(_look_up(links, texts, best, to_arrow_schema(out)), out), "links-looked-up")
    rare = looked.select("_row", F.explode(F.arrays_zip("links", "times")).alias("held"))
    sums = rare.select("_row", "held.links", "held.times").join(counts, F.col("links") == F.col("link")).groupBy(
        "_row"
    ).agg(
        F.sum(F.col("texts") * F.col("times")).alias("_sum"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
    )
    return looked.drop("links", "times").join(sums, "_row", "left").withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0)),
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)),
    }).drop("_row", "_sum", "_best")
