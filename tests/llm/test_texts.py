"""Text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm.licenses import known_licenses, scan_licenses
from recordflow.llm.mixing import mix_sources, source_targets
from recordflow.llm.repeated_bytes import remove_repeated_bytes
from recordflow.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from recordflow.llm.similar_sets import similar_documents
from recordflow.llm.texts import row_groups
from recordflow.llm.tokenizer import PieceEncoder, encode_texts

SCHEMA = "doc_id long, text string, source string, removed string, place int"


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, near copies, odd white space, nulls and a very long word."""
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 9))) for _ in range(3000)]

    def text(n):
        return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\n", "\t ", ". "]) for _ in range(n))

    shared, base = text(90), text(300)
    texts = [None, "", " ", "one", "One two", "one  two", "z" * 3000, "ab" * 900, text(900)]
    texts += [text(pick.randrange(200)) + shared + text(pick.randrange(200)) for _ in range(6)]
    for _ in range(8):
        parts = base.split(" ")
        parts[pick.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    texts += [texts[9], base, base, base.upper()]
    return [(i * 3, t, None if i % 5 == 0 else f"s{i % 4}", "clash", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def covered(size, starts, length):
    gone = [False] * size
    for start in starts:
        gone[start:start + length] = [True] * length
    return gone


def test_repeated_bytes_are_those_that_brute_force_finds(docs, rows):
    got = {r.doc_id: r for r in remove_repeated_bytes(docs, 400).collect()}
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(b[i:i + 400] for b in data.values() for i in range(len(b) - 399))
    assert len(got) == len(rows)
    for doc_id, b in data.items():
        gone = covered(len(b), [i for i in range(len(b) - 399) if seen[b[i:i + 400]] > 1], 400)
        assert bytes(got[doc_id].kept) == bytes(x for x, g in zip(b, gone) if not g)
        assert sum(s.end - s.start for s in got[doc_id].removed) == sum(gone)


def test_repeated_passages_stay_only_where_they_come_first(docs, rows):
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))
    got = {r.doc_id: r for r in remove_repeated_passages(docs, 50, joined=True).collect()}
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    first = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i:i + 50]), doc_id)
    for doc_id, own in words.items():
        gone = covered(len(own), [i for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < doc_id], 50)
        assert (got[doc_id].text or "").encode() == b" ".join(w for w, g in zip(own, gone) if not g)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(own), sum(gone))


def test_two_texts_under_one_id_are_judged_apart(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    passage, long, short = (" ".join(pick.sample(words, n)) for n in (80, 260, 5))
    texts = [(1, passage), (7, f"{long} {passage}"), (7, short), (7, passage + " more"), (None, passage), (8, long)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.n_words): r.text for r in remove_repeated_passages(docs, 50, joined=True).collect()}
    assert got == {
        (1, 80): passage, (7, 340): long, (7, 5): short, (7, 81): "more", (None, 80): "", (8, 260): "",
    }
    kept = {(r.doc_id, r.text): bytes(r.kept).decode() for r in remove_repeated_bytes(docs, 400).collect()}
    assert kept[(7, short)] == short and kept[(1, passage)] == "" and kept[(7, passage + " more")] == " more"
    assert kept[(8, long)] == "" and len(kept) == 6


def test_uncut_documents_keep_their_white_space(docs, rows):
    texts = {i: t for i, t, *_ in rows}
    for row in remove_repeated_passages(docs, 50).where("n_removed = 0").collect():
        assert row.text == texts[row.doc_id]


def test_similar_documents_are_those_that_brute_force_links(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        own = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set()
    part = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}
    assert len(set(part.values())) < len(part)


def test_pieces_equal_the_librarys(spark, docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in encode_texts(docs, path).collect():
        text = rows[row.doc_id // 3][1] or ""
        assert row.ids == known.encode(text, add_eos=True)
        assert row.decoded == known.decode(row.ids) == text
    with open(path, "rb") as file:
        encoder = PieceEncoder(file.read())
    pick = random.Random(3)
    odd = ["▁x", "a▁▁b ", "\x00", "<0x0A></s>", "한국어 😀😀 Ａ", " " * 40, "a" * 300, "\n\n \n"]
    odd += ["".join(pick.choice("abcdethe한é") for _ in range(9000)), "ab" * 5000]
    odd += ["".join(pick.choice("ab cdethe ing\n.▁é") for _ in range(60)) for _ in range(500)]
    for text in odd:
        ids = known.encode(text)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == known.decode(ids)


def test_targets_share_all_words_and_stop_at_the_cap(spark):
    sized = spark.createDataFrame([(1, "a", 10), (2, "b", 500), (3, None, 490), (4, "c", 0)], "doc_id long, source string, size long")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    # Weights 1, 2, 3 and 1 again for null; a stops at 30 and c at 0, b and null share 970 as 2 to 1.
    assert got == pytest.approx({"a": 30, "b": 970 * 2 / 3, "c": 0, None: 970 / 3})


def test_a_mix_takes_each_source_near_its_target_and_repeats_itself(spark):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.least(F.col("id") % 9, F.lit(3))).alias("source"),
        F.repeat(F.lit("w "), (F.col("id") % 20).cast("int")).alias("text"), F.lit(1).alias("copies"),
    )
    mixed = mix_sources(many)
    assert mixed.columns == many.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts == Counter(r.doc_id for r in mix_sources(many).collect()) and max(counts.values()) <= 3
    sized = many.select("doc_id", "source", (F.col("doc_id") % 20).alias("size"))
    taken = defaultdict(int)
    for doc_id, n in counts.items():
        taken[f"s{min(doc_id % 9, 3)}"] += n * (doc_id % 20)
    for row in source_targets(sized).collect():
        assert abs(taken[row.source] - row.target) <= 20


def test_licenses_are_found_whole_and_slightly_changed(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without any restriction"
    )
    docs = spark.createDataFrame(
        [(1, f"{'word ' * 500}{grant} {'more ' * 300}"), (2, "released UNDER the\nMIT license"), (3, "the MIT license"),
         (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0."), (6, "Licensed under CC BY-NC 4.0.")],
        "doc_id long, text string",
    )
    assert sorted((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == [
        (1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0"),
    ]


def test_whole_texts_later_parts_and_usual_notices_name_their_license(spark):
    texts = dict(known_licenses())  # the last entry of each name is its whole text
    words = {name: text.split() for name, text in texts.items()}
    notices = [
        ("MIT", "Licensed under the MIT License"), ("MIT", "Distributed under the MIT License."),
        ("BSD-2-Clause", "It is under the BSD 2-Clause License."), ("ISC", "released under the ISC licence"),
        ("GPL-2.0", "under the terms of the GNU General Public License, version 2"), ("LGPL-2.1", "licensed under the LGPL v2.1"),
        ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 "
                    "of the License, or (at your option) any later version"),
        ("AGPL-3.0", "under the GNU Affero General Public License v3"), ("MPL-2.0", "This Source Code Form is subject to the terms of "
                                                                            "the Mozilla Public License, v. 2.0."),
        ("CC0-1.0", "released under the CC0 1.0 license"), ("CC-BY-SA-4.0", "shared under CC BY-SA 4.0"),
    ]
    parts = [(name, " ".join(words[name][len(words[name]) // 2:][:200])) for name in ("Apache-2.0", "GPL-2.0", "MPL-2.0", "CC0-1.0")]
    rows = [*texts.items(), *notices, *parts]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = defaultdict(list)
    for row in scan_licenses(docs).collect():
        got[row.doc_id].append(row.license)
    assert [(name, got[i]) for i, (name, _) in enumerate(rows)] == [(name, [name]) for name, _ in rows]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (
        remove_repeated_bytes(none), remove_repeated_passages(none), similar_documents(none), mix_sources(none),
        scan_licenses(none), encode_texts(none, path),
    ):
        assert result.collect() == []


def test_rows_without_id_and_repeated_rows_are_kept(spark):
    text = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert [len(r.kept) for r in remove_repeated_bytes(docs).collect()] == [0, 0, 0, 0]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 0), (0, 80), (1, 0), (1, 0)]
    assert Counter(r.component_id for r in similar_documents(docs).collect()) == {1: 3, None: 1}


def test_a_batch_is_taken_in_small_pieces():
    offsets = np.arange(0, 4 << 20, 2048)
    sizes = [offsets[high] - offsets[low] for low, high in row_groups(offsets)]
    assert sum(sizes) == offsets[-1]
    assert max(sizes) <= 256 << 10
