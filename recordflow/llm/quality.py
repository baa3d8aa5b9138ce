"""Classify text quality with naive Bayes support vectors.

Features are n-grams of words, for what a text says, and of word forms, for what
it looks like. A form keeps a word's punctuation and writes its letters and digits
as classes. Each n-gram counts once per text, scaled by the log ratio of how often
the two classes hold it, and a linear model with hinge loss is fitted to these
by dual coordinate descent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose forms a worker keeps.
CACHED = 400_000

#: Different hashes by which rare n-grams are told from others.
HASHES = 1 << 24

#: A word of only letters, with at most one closing mark, is plain.
PLAIN = re.compile(r"[^\W\d_]+[.,]?")
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


@lru_cache(CACHED)
def form(word: str) -> str:
    """Plain words by case, length class and closing mark; others with letters and digits as classes.

    A space comes first, which tells forms from words.
    """
    if PLAIN.fullmatch(word):
        size = len(word)
        closing = word[-1] if word[-1] in ".," else ""
        return (" A" if word[0].isupper() else " a") + ("1" if size < 4 else "2" if size < 9 else "3") + closing
    return " " + DIGITS.sub("0", LETTERS.sub("a", word))[:12]


def features(text: str) -> set[str | tuple[str, ...]]:
    """All n-grams of up to two words and up to three forms of a text, and whether few of its words differ."""
    words = text.split()
    forms = [form(word) for word in words]
    found = set(forms)
    found.update(zip(forms, forms[1:]))
    found.update(zip(forms, forms[1:], forms[2:]))
    plain = text.lower().split()
    found.update(plain)
    found.update(zip(plain, plain[1:]))
    found.add(f"different {round(4 * len(set(words)) / len(words)) if words else 'none'}")
    found.add(f"length {min(len(words), 4000).bit_length()}")
    return found


def hashes(found: Collection[str | tuple[str, ...]]) -> np.ndarray:
    """A number below ``HASHES`` for each n-gram, the same within one process."""
    return np.fromiter(map(hash, found), np.int64, len(found)) % HASHES


@dataclass
class QualityModel:
    """Weights of n-grams, and how a margin becomes a score."""

    weights: dict[str | tuple[str, ...], float]
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: set[str | tuple[str, ...]]) -> float:
        hits = [weight for weight in map(self.weights.get, found) if weight is not None]
        return self.bias + sum(hits) / max(len(hits), 1) ** 0.5

    def score(self, margin: float) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: np.ndarray, rounds: int) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent.

    Each step solves the problem for one text's multiplier and keeps the weights up
    to date; a multiplier stays between 0 and the text's ``cost``.
    """
    weights, duals = np.zeros(size), np.zeros(len(rows))
    norms = np.array([v @ v for v in values])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            if norms[i] > 0:
                slope = signs[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(duals[i] - slope / norms[i], 0.0), cost[i])
                if new != duals[i]:
                    weights[rows[i]] += (new - duals[i]) * signs[i] * values[i]
                    duals[i] = new
    return weights


def fit_quality(texts: list[tuple[str, int]], least: int = 3, most_features: int = 200_000, rounds: int = 10) -> QualityModel:
    """Fit the classifier to texts labelled 0 or 1.

    N-grams in fewer than ``least`` texts are ignored, as are all but the
    ``most_features`` most common. Both classes weigh the same. With only one
    class, every text scores that class's label.
    """
    labels = np.array([label for _, label in texts], np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel({}, shift=30.0 if labels.any() else -30.0)
    # N-grams are made anew on each pass rather than held for all texts. The first only counts
    # hashes, so that the many n-grams of one text or two take no memory in the second.
    crowd = np.zeros(HASHES, np.uint16)
    for text, _ in texts:
        found = hashes(features(text))
        crowd[found] += crowd[found] < least
    counts: Counter = Counter()
    for text, _ in texts:
        found = list(features(text))
        counts.update(compress(found, crowd[hashes(found)] >= least))
    names = [f for f, n in counts.most_common(most_features) if n >= least]
    del counts
    ids = {f: i for i, f in enumerate(names)}
    rows = [np.array(sorted(ids[f] for f in own if f in ids), np.int32) for own in (features(text) for text, _ in texts)]
    held = np.ones((2, len(ids) + 1))
    for row, label in zip(rows, labels):
        held[label, row] += 1
    ratios = np.log(held[1] / (np.bincount(labels)[1] + 2)) - np.log(held[0] / (np.bincount(labels)[0] + 2))
    ratios[-1] = 1.0  # the bias
    values = [np.append(ratios[row] / max(len(row), 1) ** 0.5, 1.0) for row in rows]
    rows = [np.append(row, len(ids)) for row in rows]
    cost = len(labels) / (2.0 * np.bincount(labels)[labels])
    weights = descend(rows, values, np.where(labels == 1, 1.0, -1.0), len(ids) + 1, cost, rounds)
    scaled = weights[:-1] * ratios[:-1]
    model = QualityModel(dict(zip(names, scaled.tolist())), float(weights[-1]))
    margins = np.array([weights[row] @ value for row, value in zip(rows, values)])
    # A logistic curve through the margins, by gradient steps on the log loss.
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))) - labels
        slope, shift = slope - 0.5 * float(error @ margins) / len(labels), shift - 0.5 * float(error.mean())
    model.slope, model.shift = max(slope, 1e-3), shift
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, from 0 (poor) to 1, by each document's whole ``text``.

    Null counts as empty. All columns of ``docs`` stay; one named
    ``quality_score`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop("quality_score")
    out = docs.withColumn("quality_score", F.lit(0.0)).schema
    schema = to_arrow_schema(out)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of bounded size, sent once per executor

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [float(model.score(model.margin(features(t.as_py() or "")))) for t in batch.column("text")]
            columns = [batch.column(f.name).cast(f.type) for f in schema if f.name != "quality_score"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], schema=schema)

    return docs.mapInArrow(score, out)
