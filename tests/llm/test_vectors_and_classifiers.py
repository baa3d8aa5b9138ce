"""Vector searches against brute force and classifiers on held-out rows, all made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordflow.llm import exact_top as exact_top_module, nearest as nearest_module
from recordflow.llm.exact_top import exact_top
from recordflow.llm.nearest import nearest_neighbours
from recordflow.llm.quality import features, fit_quality, score_quality
from recordflow.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from recordflow.operators.graphs import components


def expected(vectors, queries, count):
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:count]]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    return out


def test_exact_top_equals_brute_force_with_copies_and_odd_vectors(spark):
    pick = np.random.default_rng(5)
    vectors = {i: pick.integers(-200, 200, 12).tolist() for i in range(400)}
    vectors |= {i: vectors[7] for i in range(400, 460)} | {460: [0] * 12, 461: [10**9] * 12}
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [1, 2]), (None, [1] * 12)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<long>")
    got = exact_top(table, table.where("vec_id % 10 = 0"), 5).collect()
    assert found(got) == expected(vectors, [i for i in vectors if i % 10 == 0], 5)


def test_near_vectors_are_mostly_found_and_scored_exactly(spark):
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(20, 32))
    vectors = {i: (centres[i % 20] + pick.normal(size=32) * 0.5).tolist() for i in range(1500)}
    vectors |= {i: vectors[40] for i in range(1500, 1560)}
    odd = [(9000, None), (9020, [0.0] * 32), (9040, [float("nan")] * 32), (9060, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>")
    got = found(nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).collect())
    want = expected(vectors, [i for i in vectors if i % 20 == 0], 10)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert [i for i, _ in got[1500]] == [i for i, _ in want[1500]]
    assert all(score == pytest.approx(np.dot(vectors[q], vectors[i])) for q in got for i, score in got[q])


def test_queries_with_few_near_vectors_still_get_all_there_are(spark):
    vectors = {0: [1.0] + [0.5] * 15, 1: [-1.0] + [-0.5] * 15, 2: [0.0] * 15 + [1.0]}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, vector array<double>")
    got = found(nearest_neighbours(table, table, 20).collect())
    assert {q: [i for i, _ in rows] for q, rows in got.items()} == {0: [2, 1], 1: [2, 0], 2: [0, 1]}


def broadcast_rows(plan):
    """The schemas of all tables that a plan collects and sends to every task."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return broadcast_rows(plan.initialPlan())
    own = [plan.schema().simpleString()] if plan.nodeName() == "BroadcastExchange" else []
    children = plan.children()
    return own + [found for i in range(children.size()) for found in broadcast_rows(children.apply(i))]


@pytest.mark.parametrize("search, module", [(nearest_neighbours, nearest_module), (exact_top, exact_top_module)])
def test_vectors_are_never_sent_whole_to_every_task(spark, monkeypatch, search, module):
    made, save = [], module.saved
    monkeypatch.setattr(module, "saved", lambda df, name: made.append(df) or save(df, name))
    rows = [(i, [i % 7 - 3, i % 5 - 2, 1]) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    made.append(search(table, table.where("vec_id % 10 = 0"), 3))
    sent = [kind for df in made for kind in broadcast_rows(df._jdf.queryExecution().executedPlan())]
    assert sent and not [kind for kind in sent if "array<" in kind or "vec_id" in kind or "query_id" in kind]


@pytest.mark.parametrize("search", [exact_top, nearest_neighbours])
def test_a_longer_vector_changes_no_other_result(spark, search):
    pick = np.random.default_rng(9)
    vectors = {i: pick.integers(-50, 50, 8).tolist() for i in range(60)}
    longer = {100: [1] * 9, 101: [2] * 9, 102: [-1] * 9}
    kind = "vec_id long, vector array<long>"
    alone, both = (spark.createDataFrame([*rows.items()], kind) for rows in (vectors, vectors | longer))
    want = found(search(alone, alone.where("vec_id % 10 = 0"), 3).collect())
    got = found(search(both, both.where("vec_id % 10 = 0"), 3).collect())
    assert [i for i, _ in got.pop(100)] == [101, 102]
    assert got == want and len(want) == 6


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 101), (102, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100, 102: 100}


@pytest.fixture(scope="module")
def comments():
    """Made-up comments; those labelled 1 hold an insult, some written to slip through."""
    pick = random.Random(2)
    plain = ["".join(pick.choice("mnopqrstuv") for _ in range(6)) for _ in range(300)]
    insults = ["dumbhead", "nitwit", "numbskull"]
    rows = []
    for i in range(900):
        own = [pick.choice(plain) for _ in range(pick.randrange(5, 60))]
        if i % 6 == 0:
            own.insert(pick.randrange(len(own)), pick.choice(insults))
        rows.append((" ".join(own), int(i % 6 == 0)))
    return rows


def test_a_learned_lexicon_finds_held_out_and_disguised_insults(spark, comments):
    lexicon = learn_lexicon(comments[:600])
    texts = comments[600:] + [("such a NUMB5KULL here", 1), ("what a nіtwіt", 1), ("", 0), (None, 0)]
    table = spark.createDataFrame(texts, "text string, label int")
    assert all((r.toxicity >= 0.5) == r.label and 0 <= r.toxicity <= 1 for r in score_toxicity(table, lexicon).collect())


def test_insults_count_after_any_mark_or_white_space(spark, comments):
    lexicon = learn_lexicon(comments[:600])
    forms = ['"nitwit"', "(nitwit)", "[nitwit]", "*nitwit*", "you-nitwit", "you\u00a0nitwit", "\u201cnitwit\u201d", "so,nitwit", "_nitwit_"]
    table = spark.createDataFrame([(f"what a {form} here",) for form in forms], "text string")
    assert all(r.toxicity >= 0.5 for r in score_toxicity(table, lexicon).collect())
    quoted = learn_lexicon([(text.replace("nitwit", '"nitwit"'), label) for text, label in comments[:600]])
    assert quoted.weights == lexicon.weights


def test_disguised_letters_and_invisible_characters_hide_no_insult(spark, comments):
    lexicon = learn_lexicon(comments[:600])
    forms = [
        "nit\u200bwit", "nit\u00adwit", "\uff4e\uff49\uff54\uff57\uff49\uff54", "n\u00edtw\u00eft", "ni\u0336t\u0336wit",
        "\U0001d427\U0001d422\U0001d42d\U0001d430\U0001d422\U0001d42d", "n\u0456\u0301twit", "nit\ufe0fwit",
    ]
    table = spark.createDataFrame([(f"what a {form} here",) for form in forms], "text string")
    assert all(r.toxicity >= 0.5 for r in score_toxicity(table, lexicon).collect())


def test_short_insults_count_as_whole_words_only(comments):
    """The insult of three letters is made up for the test."""
    lexicon = learn_lexicon([(text + (" zug" if label else ""), label) for text, label in comments[:600]])
    automaton = lexicon.automaton()
    assert lexicon.density("you zug!", automaton) > 0
    assert lexicon.density("a zugma", automaton) == 0


def test_exception_phrases_take_back_their_matches():
    lexicon = Lexicon({"trash": 2.0}, ["trash can"])
    automaton = lexicon.automaton()
    assert lexicon.density("put it in the trash can please", automaton) == 0
    assert lexicon.density("this is trash", automaton) > 0


def test_quality_model_separates_held_out_texts_and_takes_odd_ones(spark):
    pick = random.Random(4)
    letters = "abcdefghij"
    rows = []
    for i in range(600):
        own = ["".join(pick.choice(letters) for _ in range(pick.randrange(2, 9))) for _ in range(40)]
        rows.append((" ".join(own if i % 4 else [w + pick.choice(["%%", "&&"]) for w in own]), int(i % 4 > 0)))
    model = fit_quality(rows[:400])
    table = spark.createDataFrame([*rows[400:], ("", None), (None, None)], "text string, quality_score int")
    scores = [r.quality_score for r in score_quality(table, model).collect()]
    assert len(scores) == 202 and all(0 <= s <= 1 for s in scores)
    truth = spark.createDataFrame(rows[400:], "text string, label int")
    right = [(r.quality_score >= 0.3) == r.label for r in score_quality(truth, model).collect()]
    assert sum(right) >= 0.95 * len(right)


def test_quality_tells_texts_apart_by_their_words():
    """Both kinds look alike; only some pairs of words give the poor ones away."""
    pick = random.Random(6)
    plain = ["".join(pick.choice("mnopqrstuv") for _ in range(6)) for _ in range(200)]
    rows = []
    for i in range(600):
        own = [pick.choice(plain) for _ in range(30)]
        own[10:12] = ["cheap", "pills"] if i % 3 == 0 else pick.choice([["cheap", "bread"], ["sleep", "pills"]])
        rows.append((" ".join(own), int(i % 3 > 0)))
    model = fit_quality(rows[:400])
    right = [(model.score(model.margin(features(text))) >= 0.5) == label for text, label in rows[400:]]
    assert sum(right) >= 0.95 * len(right)


def test_classifiers_without_examples_of_both_kinds():
    assert learn_lexicon([("a b", 0)]).weights == {}
    assert fit_quality([("a b", 1)]).score(0.0) > 0.99
