"""Score texts for toxicity with a weighted lexicon.

Entries are word beginnings or whole short words. Texts are folded first, so that
spellings meant to slip through still match: full-width, mathematical and accented
letters, look-alikes of other alphabets and digits that stand for letters become
plain Latin letters, and invisible characters go. White space and punctuation of
any alphabet separate words. One pass of an
Aho-Corasick automaton adds up the weights of all entries and takes back those
inside exception phrases. The sum is divided by a slowly growing function of
the text's length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cyrillic and Greek letters and the Latin ones that they look like.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ο": "o", "α": "a", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}

#: Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


#: Accents that stand alone, and selectors of a character's looks.
OVERLAID = re.compile("[\u0300-\u036f\ufe00-\ufe0f]")


class Folding(dict):
    """A translation table that keeps letters, their marks and digits, without accents on Latin letters.

    Characters that can't be seen are deleted, as they don't separate words; all others become spaces.
    """

    def __missing__(self, code: int) -> int | None:
        char = chr(code)
        kind, base = unicodedata.category(char), unicodedata.normalize("NFD", char)[0]
        if kind == "Cf" or OVERLAID.match(char):
            self[code] = None
        elif kind[0] not in "LMN":
            self[code] = ord(" ")
        else:
            self[code] = ord(base) if base.isascii() else code
        return self[code]


#: Asterisks stay at first, as those inside a word stand for letters.
FOLDED = Folding(str.maketrans(LOOKALIKES | SUBSTITUTES | {"*": "*"}))
OUTER_ASTERISKS = re.compile(r"(?<!\w)\*+|\*+(?!\w)")

#: Shortest and longest word beginning that is learned, with the space after a word that ends there.
SHORTEST, LONGEST = 4, 9


def folded(text: str) -> str:
    """The text's words as the lexicon sees them, with one space before and after each."""
    text = unicodedata.normalize("NFKC", text).lower().translate(FOLDED)
    if "*" in text:
        text = OUTER_ASTERISKS.sub(" ", text)
    return f" {' '.join(text.split())} "


@dataclass
class Lexicon:
    """Weights of word beginnings, and phrases in which they mean no harm.

    ``threshold`` is the weight per length that scores one half.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        values = {f" {entry}": weight for entry, weight in self.weights.items()}
        inside = {
            f" {phrase} ": -sum(w for entry, w in values.items() if entry in f" {phrase} ")
            for phrase in self.exceptions
        }
        for entry, value in (values | inside).items():
            found.add_word(entry, value)
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str, automaton: ahocorasick.Automaton) -> float:
        """Weight of all matches over the length's fourth root."""
        if not len(automaton):
            return 0.0
        text = folded(text)
        total = sum(value for _, value in automaton.iter(text))
        return max(total, 0.0) / (text.count(" ") + 1) ** 0.25

    def score(self, density: float) -> float:
        return density / (density + self.threshold)


def learn_lexicon(rows: list[tuple[str, int]], least: int = 3, purity: float = 0.9) -> Lexicon:
    """Entries that mark the texts labelled 1, with weights and exceptions.

    Takes the beginning that marks most texts not marked yet, again and again, so
    chance words of marked texts stay out. An entry needs ``least`` new texts and
    ``purity`` of its texts, weighted by class size, must be labelled 1. Words
    that hold an entry but occur in texts labelled 0 only become exceptions.
    """
    total = Counter(label for _, label in rows)
    if not total[0] or not total[1]:
        return Lexicon({})

    def words(label: int) -> Iterator[set[str]]:
        """Distinct words of each text, made anew on each pass rather than held for all texts."""
        return (set(folded(text).split()) for text, own in rows if own == label)

    def beginnings(own: set[str]) -> set[str]:
        """Beginnings of words; words one letter too short for that count as a whole."""
        whole = {f"{word} " for word in own if len(word) == SHORTEST - 1}
        return whole | {word[:n] for word in own for n in range(SHORTEST, min(len(word), LONGEST) + 1)}

    counts: Counter = Counter()
    for own in words(1):
        counts.update(beginnings(own))
    marked: dict[str, set[int]] = {entry: set() for entry, n in counts.items() if n >= least}
    del counts
    for at, own in enumerate(words(1)):
        for entry in beginnings(own) & marked.keys():
            marked[entry].add(at)
    clean: Counter = Counter()
    for own in words(0):
        clean.update(beginnings(own) & marked.keys())

    def pure(entry: str) -> bool:
        hit = len(marked[entry]) / total[1]
        return hit / (hit + clean[entry] / total[0]) >= purity

    left = {entry: set(texts) for entry, texts in marked.items() if pure(entry)}
    # Then entries as common as these, which other texts may hold alone.
    common = sorted(left, key=lambda e: (-len(left[e]), len(e), e))
    common = [e for e in common if len(left[e]) >= max(least, len(left[common[0]]) / 4)]
    chosen: list[str] = []
    while left:
        entry = max(left, key=lambda e: (len(left[e]), -len(e), e))
        if len(left[entry]) < least:
            break
        chosen.append(entry)
        gone = left.pop(entry)
        left = {e: rest for e, texts in left.items() if len(rest := texts - gone) >= least}
    for entry in common:
        if not any(entry.startswith(e) or e.startswith(entry) for e in chosen):
            chosen.append(entry)
    weights = {
        entry: math.log((len(marked[entry]) + 0.5) / (total[1] + 1)) - math.log((clean[entry] + 0.5) / (total[0] + 1))
        for entry in chosen
    }
    seen = [Counter(), Counter()]
    starts = tuple(weights)
    for label in (0, 1):
        for own in words(label):
            seen[label].update(word for word in own if starts and f"{word} ".startswith(starts))
    lexicon = Lexicon(weights, sorted(w for w, n in seen[0].items() if n >= least and not seen[1][w]))
    automaton = lexicon.automaton()
    scored = sorted(((lexicon.density(text, automaton), label) for text, label in rows), reverse=True)
    # The cut that puts most texts on their side, half-way to the next density.
    right, best = total[0], (total[0], math.inf)
    for at, (density, label) in enumerate(scored):
        right += 1 if label else -1
        following = scored[at + 1][0] if at + 1 < len(scored) else 0.0
        if density > following and right > best[0]:
            best = (right, (density + following) / 2)
    lexicon.threshold = best[1] if best[1] < math.inf else 1.0
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to each document by its whole ``text``.

    Half and more means toxic. Null and empty texts score 0. All columns of
    ``docs`` stay; one named ``toxicity`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    docs = docs.drop("toxicity")
    out = docs.withColumn("toxicity", F.lit(0.0)).schema
    schema = to_arrow_schema(out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = [
                lexicon.score(lexicon.density(text.as_py(), automaton)) if text.is_valid else 0.0
                for text in batch.column("text")
            ]
            columns = [batch.column(f.name).cast(f.type) for f in schema if f.name != "toxicity"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], schema=schema)

    return docs.mapInArrow(score, out)
