"""Rank documents for query items by the terms they share.

The terms of the items are dealt to a few owners, the rarest and weightiest
terms to the first. Items pass from owner to owner in bundles. A bundle carries
the scores that its documents have so far, and each owner adds what its own
terms contribute. Contributions are integers, so their order doesn't matter.

Documents are dealt into blocks of even size, and each block is a pipeline of
its own: no task holds more than a block, however common a term is. A document
leaves a bundle once the terms still to come can't lift it into the best of its
block, so the common terms of the last owners touch few documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from recordflow.llm.texts import row_groups, text_buffer
from recordflow.session import saved

#: Documents in a block, on average.
BLOCK_DOCUMENTS = 4096

#: Terms of items looked for in one pass over the documents.
TERMS_AT_ONCE = 200_000

#: An owner takes terms in at most this share of all documents; the last takes the rest.
OWNERS = (1 / 64, 1 / 8, 1.0)

#: Bytes that stand between terms: all ASCII but letters and digits.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

BUNDLE = "block long, item int, rows array<long>, docs array<long>, scores array<long>"


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of a string column as bytes, end to end, and each text's first (plus the end).

    Only A to Z are lower-cased.
    """
    data, offsets = text_buffer(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~APART[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    bounds = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(end - begin, out=bounds[1:])
    letters = LOWER[data[inside[1:-1]]]
    terms = pa.Array.from_buffers(
        pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
    )
    return terms, np.searchsorted(begin, offsets)


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    """Values as lists, one per row; ``owner`` gives each value's row, in order."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), pa.array(values)
    )


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, first = terms_of(batch.column("text"))
        lists = pa.LargeListArray.from_arrays(pa.array(first), terms)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").cast(pa.int64()), lists.cast(pa.list_(pa.binary()))], ["item_id", "terms"]
        )


def _count_terms(vocabulary: list[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(vocabulary, pa.large_binary())
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets):
                part = batch.slice(low, high - low)
                terms, first = terms_of(part.column("text"))
                found = pc.index_in(terms, value_set=wanted)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))[found.is_valid().to_numpy(False)]
                held, times = np.unique(
                    text * len(vocabulary) + found.drop_null().to_numpy(), return_counts=True
                )
                owner, term = np.divmod(held, max(len(vocabulary), 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), pa.array(np.diff(first)),
                    _lists(term.astype(np.int32), owner, part.num_rows), _lists(times, owner, part.num_rows),
                ], ["doc_id", "n", "terms", "times"])

    return count


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _contributions(weights: np.ndarray, owned: np.ndarray):
    """Keep the terms of one owner, and turn their numbers into contributions."""

    def contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy()
            text, term = pc.list_parent_indices(terms).to_numpy(), terms.flatten().to_numpy()
            mine = owned[term]
            text, term, times = text[mine], term[mine], times[mine]
            norm = batch.column("norm").to_numpy()[text]
            score = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))
            new = {"terms": _lists(term, text, batch.num_rows), "scores": _lists(score, text, batch.num_rows)}
            out = pa.table({
                name: new[name] if name in new else batch.column(name)
                for name in ("block", "row", "doc", "terms", "scores")
            })
            yield from out.filter(pc.greater(pc.list_value_length(out["terms"]), 0)).to_batches()

    return contribute


def _best(scores: np.ndarray, count: int) -> int:
    """The lowest of the ``count`` highest scores, or 0 if there are fewer."""
    return int(np.partition(scores, -count)[-count]) if len(scores) >= count else 0


def _add(items: dict[int, list[int]], here: dict[int, int], later: dict[int, int], count: int):
    """Add one owner's contributions to the bundles of a block.

    ``items`` gives the owner's terms of each item; ``here`` and ``later`` what an
    item can gain at most from this owner on, and after it.
    """

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        block = (bundles if len(bundles) else postings)["block"][0].as_py()
        lists = postings["terms"].combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        text = pc.list_parent_indices(lists).to_numpy()
        term, gain = lists.flatten().to_numpy(), pc.list_flatten(postings["scores"]).to_numpy()
        order = np.argsort(term, kind="stable")
        term, gain = term[order], gain[order]
        carried = {b["item"]: b for b in bundles.to_batches() for b in _bundles(b)}
        old = [b["rows"] for b in carried.values()]
        all_rows = np.concatenate([postings["row"].to_numpy(), *old])
        all_docs = np.concatenate([postings["doc"].to_numpy(), *(b["docs"] for b in carried.values())])
        rows, where = np.unique(all_rows, return_index=True)
        docs = all_docs[where]
        place = np.searchsorted(rows, postings["row"].to_numpy())[text][order]
        out = defaultdict(list)
        for item in sorted(items.keys() | carried.keys()):
            total = np.zeros(len(rows), np.int64)
            open_to = None
            if item in carried:
                at = np.searchsorted(rows, carried[item]["rows"])
                total[at] = carried[item]["scores"]
                if here[item] < _best(total[at], count):
                    open_to = at  # no other document can catch up
            for t in items.get(item, ()):
                low, high = np.searchsorted(term, (t, t + 1))
                total[place[low:high]] += gain[low:high]
            held = np.flatnonzero(total) if open_to is None else open_to
            scores = total[held]
            kept = scores + later[item] >= _best(scores, count)
            if kept.any():
                out["block"].append(block)
                out["item"].append(item)
                out["rows"].append(rows[held[kept]])
                out["docs"].append(docs[held[kept]])
                out["scores"].append(scores[kept])
        kinds = {"block": pa.int64(), "item": pa.int32()}
        return pa.table({
            name: pa.array(out[name], kinds.get(name, pa.list_(pa.int64())))
            for name in ("block", "item", "rows", "docs", "scores")
        })

    return add


def _bundles(batch: pa.RecordBatch) -> Iterator[dict]:
    for i, item in enumerate(batch.column("item").to_pylist()):
        yield {"item": item} | {name: batch.column(name)[i].values.to_numpy() for name in ("rows", "docs", "scores")}


def _ranked(docs: DataFrame, wanted: list[Row], count: int) -> DataFrame:
    """The best documents of a bounded number of items, given as rows of item_id and term."""
    spark = docs.sparkSession
    vocabulary = sorted({bytes(row.term) for row in wanted})
    number = {term: i for i, term in enumerate(vocabulary)}
    ids = sorted({row.item_id for row in wanted}, key=lambda i: (i is None, i))
    item_of = {item_id: i for i, item_id in enumerate(ids)}
    terms_in = defaultdict(list)
    for row in wanted:
        terms_in[item_of[row.item_id]].append(number[bytes(row.term)])

    found = saved(
        docs.select("doc_id", "text").mapInArrow(
            _count_terms(vocabulary), "doc_id long, n long, terms array<int>, times array<long>"
        ).where("n > 0").withColumn("row", F.monotonically_increasing_id()),
        "term-counts",
    )
    size = found.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    blocks = max(1, math.ceil(size.documents / BLOCK_DOCUMENTS))
    norm = F.expr(f"50 + (50 * n * {size.documents}L) div {size.terms or 1}L")
    found = found.select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "row",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"), norm.alias("norm"), "terms", "times",
    )
    most = F.expr("1000000000 * held.times div (1000 * held.times + 20 * norm)")
    stats = found.select("norm", F.explode(F.arrays_zip("terms", "times")).alias("held")).groupBy(
        F.col("held.terms").alias("term")
    ).agg(F.count("*").alias("holding"), F.max(most).alias("most")).collect()

    weights, gains = np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64)
    owner = np.zeros(len(vocabulary), np.int64)
    for row in stats:
        weights[row.term] = term_weight(size.documents, row.holding)
        gains[row.term] = weights[row.term] * row.most
        owner[row.term] = np.searchsorted(OWNERS, row.holding / size.documents)

    bundles = spark.createDataFrame([], BUNDLE)
    for stage in range(len(OWNERS)):
        own = {item: [t for t in terms if owner[t] == stage] for item, terms in terms_in.items()}
        here, later = (
            {item: int(sum(gains[t] for t in terms if owner[t] >= first)) for item, terms in terms_in.items()}
            for first in (stage, stage + 1)
        )
        postings = found.mapInArrow(
            _contributions(weights, owner == stage),
            "block long, row long, doc long, terms array<int>, scores array<long>",
        )
        bundles = bundles.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(
            _add(own, here, later, count), BUNDLE
        )
    best = bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("held")).select(
        "item", F.col("held.docs").alias("doc"), F.col("held.scores").alias("score")
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    names = spark.createDataFrame(list(enumerate(ids)), "item int, item_id long")
    return best.withColumn("rank", place).where(F.col("rank") <= count).join(F.broadcast(names), "item").select(
        "item_id", "rank", F.when(F.col("doc") < 2**63 - 1, F.col("doc")).alias("doc_id"), "score"
    )


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``count`` documents of highest score for each item: item_id, rank, doc_id, score.

    ``docs`` has an integer ``doc_id`` and a ``text``, ``items`` an integer ``item_id``
    and a ``text``. Terms are runs of letters and digits; any character beyond ASCII
    counts as a letter. A term adds to a document's score by its weight, which falls with
    the number of documents that hold it, and by how often it stands there, less in long
    documents. Equal scores are ranked by ascending ``doc_id``, null last.

    A null text has no terms. An item without any document above 0 has no rows. Rows of
    ``items`` with one id are one item with the terms of all of them; rows of ``docs`` are
    ranked one by one, even under one id. More than ``terms_at_once`` terms of items are
    looked for in several passes over the documents.
    """
    terms = items.select("item_id", "text").mapInArrow(_item_terms, "item_id long, terms array<binary>")
    wanted = saved(terms.select("item_id", F.explode("terms").alias("term")).distinct(), "item-terms")
    passes = max(1, math.ceil(wanted.count() / terms_at_once))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    return reduce(
        DataFrame.unionByName, (_ranked(docs, wanted.where(part == i).collect(), count) for i in range(passes))
    )
