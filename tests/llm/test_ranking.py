"""Ranked search against plain scoring of every document, on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from recordflow.llm import ranking
from recordflow.llm.queries import benchmark_matches

DOCS, ITEMS = "doc_id long, text string, item_id string, score int", "item_id long, text string, doc_id string"


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered)


def brute_force(docs, items, count):
    held = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    held = [(doc_id, found) for doc_id, found in held if found]
    number, total = len(held), sum(sum(found.values()) for _, found in held)
    holding = Counter(term for _, found in held for term in found)
    wanted = {}
    for item_id, text, *_ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, own in wanted.items():
        scores = []
        for doc_id, found in held:
            norm = 50 + 50 * sum(found.values()) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * found[t] // (1000 * found[t] + 20 * norm))
                for t in own & found.keys()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:count], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Documents of common and rare words with ties, copies, odd rows and a very long text."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["É", "日本", "Straße", "x2", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return "".join(w.upper() if pick.random() < 0.1 else w for pair in zip(
            pick.choices(words, weights, k=n), pick.choices([" ", "-", ", ", "\n", "_", "\x7f"], k=n)) for w in pair)

    docs = [(i * 7, text(pick.randrange(1, 80))) for i in range(600)]
    docs += [(9_001, None), (9_002, ""), (9_003, " .,"), (None, text(40)), (None, text(40)), (9_004, text(60_000))]
    docs += [(9_010 + i, docs[5][1]) for i in range(40)] + [docs[6]] * 3
    items = [(i, text(pick.randrange(1, 30))) for i in range(25)]
    items += [(90, None), (91, "unheard"), (92, docs[5][1]), (93, "w1"), (93, "w300 w1"), (None, "w7 W7 w50")]
    return [(*d, "clash", 0) for d in docs], [(*i, "clash") for i in items]


@pytest.mark.parametrize("count,block,at_once", [(50, 4096, 200_000), (5, 64, 200_000), (3, 32, 60), (1000, 200, 200_000)])
def test_ranks_equal_plain_scoring(spark, tables, monkeypatch, count, block, at_once):
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", block)
    docs, items = tables
    got = ranking.rank_documents(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), count, at_once
    )
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, count)


def test_job_and_empty_tables(spark, tables, tmp_path):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, (DOCS, ITEMS)))
    for name, (some_docs, some_items) in {
        "full": (docs, items), "no-docs": (docs.limit(0), items), "no-items": (docs, items.limit(0)),
    }.items():
        some_docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        some_items.write.parquet(str(tmp_path / name / "benchmark.parquet"))
        found = benchmark_matches(spark, str(tmp_path / name))
        assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
        assert (found.count() > 0) == (name == "full")
