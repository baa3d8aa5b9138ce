"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import STAGES, drop_near_copies, run
from recordflow.session import saved


def test_one_document_of_each_group_stays_with_and_without_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [
        (5, one), (2, one + " more"), (None, one),  # a group with ids
        (None, two),  # no id and no partner
        (7, three), (7, three), (7, three + " more"),  # repeated under one id
        (8, four), (8, "another text under the same id"),
        (None, "no id but a copy"), (None, "no id but a copy"),
        (None, None), (None, None), (9, ""),  # no words
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = Counter((r.doc_id, (r.text or "").removesuffix(" more")) for r in got.collect())
    assert kept == Counter([
        (2, one), (None, two), (7, three), (8, four), (8, "another text under the same id"),
        (None, "no id but a copy"), (None, ""), (None, ""), (9, ""),
    ])


def test_all_stages_take_odd_rows(spark, tmp_path):
    pick = random.Random(1)

    def text(n):
        return " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    passage, long = text(80), text(300)
    rows = [(i, text(60), "en", f"s{i % 3}") for i in range(40)]
    rows += [(i, text(30) + " you stupid idiot " + text(30), "en", "s0") for i in range(40, 60)]
    rows += [(70, f"{long} {passage}", None, None), (70, "another text under the same id", "en", "s1"), (71, passage, "en", "s1"),
             (72, f"{passage} {text(90)}", "en", "s2"), (None, text(70), "en", "s1"), (None, None, None, None), (73, "", "en", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    staged, size = docs, {}
    for name, stage in STAGES[:3]:
        staged = saved(stage(spark, staged, str(tmp_path)), "stage")
        assert staged.columns == docs.columns
        size[name] = staged.count()
    assert size["toxicity"] <= len(rows) - 15
    kept = [(r.doc_id, len((r.text or "").split())) for r in staged.where("doc_id >= 70").collect()]
    assert sorted(kept) == [(70, 6), (70, 380), (72, 90), (73, 0)]
    result = run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert result.where("n_tokens != size(ids)").count() == 0 < result.count()
