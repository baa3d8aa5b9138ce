"""Encode and decode text with a byte-level merge tokenizer.

Such a tokenizer splits a text into words by a fixed pattern, and joins the
bytes of each word pair by pair: always the pair that was learned first, and
of several equal ones the leftmost. A segment tree over the ranks of all
neighbouring pairs keeps this cheap for words of any length. Its root holds the
lowest rank, a walk down the left finds where that pair stands, and a merge
changes three leaves, so a word of n bytes takes at most about n log n steps.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import WordCache, row_groups, text_buffer

#: How byte-level tokenizers split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Words kept per worker.
CACHED_WORDS = 300_000

#: Stands for a pair that never merges.
APART = (1 << 31) - 1

#: Words of more bytes than this keep their tree in packed arrays.
PACKED = 4096


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _undecided() -> re.Pattern[str]:
    """Characters whose class may differ between Unicode versions.

    These are the unassigned ones, and all beyond U+FFFF.
    """
    found = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Cn")
    return re.compile(f"[{re.escape(found)}\U00010000-{chr(sys.maxunicode)}]")


class BytePairEncoder:
    """A byte-level merge vocabulary, with exact encoding and decoding.

    Takes the text of a tokenizer's JSON file. With ``specials`` the strings of
    its special tokens become those tokens; otherwise they are plain text.
    Files that normalise text, or split it in another way, raise ValueError.
    """

    def __init__(self, source: str, specials: bool = True):
        from tokenizers import Tokenizer

        spec = json.loads(source)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = {"dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                 "end_of_word_suffix": None, "byte_fallback": False, "ignore_merges": False}
        if model["type"] != "BPE" or any((model.get(k) or v) != v for k, v in plain.items()):
            raise ValueError("a plain merge vocabulary is needed")
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("the tokenizer must split unchanged text by the byte-level pattern")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("special tokens must match exactly their own text")
        letters, vocab = byte_letters(), model["vocab"]
        self.size = max([*vocab.values(), *(t["id"] for t in added)]) + 1
        self.texts = [b""] * self.size
        for token, i in vocab.items():
            self.texts[i] = bytes(letters[c] for c in token)
        for token in added:
            self.texts[token["id"]] = token["content"].encode()
        self.bytes = [vocab[c] for c, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.ranks = {vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in added} if specials else {}
        by_length = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, by_length))) if by_length else None
        self.splitter = Tokenizer.from_str(source).pre_tokenizer
        self.stand_in = lru_cache(1 << 16)(self._stand_in)
        self.words = WordCache(lambda word: self.merge(word.encode()), CACHED_WORDS)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        ids = [self.bytes[b] for b in word]
        count = len(ids)
        if count < 2:
            return ids
        rank_of, joined, vocab = self.ranks.get, self.joined, self.size
        pack = list if count < PACKED else lambda values: array("i", values)
        leaves = 1 << (count - 2).bit_length()
        tree = pack([APART]) * (2 * leaves)
        tree[leaves:leaves + count - 1] = pack([rank_of(a * vocab + b, APART) for a, b in zip(ids, ids[1:])])
        for i in range(leaves - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left <= right else right
        before, after = pack(range(-1, count)), pack(range(1, count + 2))
        while (best := tree[1]) != APART:
            at = 1
            while at < leaves:
                at *= 2
                if tree[at] != best:
                    at += 1
            at -= leaves
            gone = after[at]
            ids[at], ids[gone] = joined[best], -1
            follows = after[at] = after[gone]
            before[follows] = at
            changed = [(at, rank_of(ids[at] * vocab + ids[follows], APART) if follows < count else APART)]
            if follows < count:
                changed.append((gone, APART))
            if at:
                changed.append((before[at], rank_of(ids[before[at]] * vocab + ids[at], APART)))
            for i, rank in changed:
                i += leaves
                tree[i] = rank
                while i > 1:
                    beside = tree[i ^ 1]
                    if beside < rank:
                        rank = beside
                    i >>= 1
                    if tree[i] == rank:
                        break
                    tree[i] = rank
        return [i for i in ids if i >= 0]

    def _stand_in(self, character: str) -> str:
        """An old character of the class that the tokenizer itself sees in this one."""
        return next((c for c in "b0" if len(self.splitter.pre_tokenize_str(c + character)) == 1), "!")

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        unsure = () if text.isascii() else set(_undecided().findall(text))
        if not unsure:
            return WORDS.findall(text)
        alike = text.translate({ord(c): self.stand_in(c) for c in unsure})
        return [text[m.start():m.end()] for m in WORDS.finditer(alike)]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        ids = self.words.__getitem__
        if self.marks is None or not self.marks.search(text):
            return list(chain.from_iterable(map(ids, self.split(text))))
        out, at = [], 0
        for mark in self.marks.finditer(text):
            out.extend(chain.from_iterable(map(ids, self.split(text[at:mark.start()]))))
            out.append(self.special[mark.group()])
            at = mark.end()
        out.extend(chain.from_iterable(map(ids, self.split(text[at:]))))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pair_encoder(source: str, specials: bool = True) -> BytePairEncoder:
    """One encoder per Python worker, with its cache, for all its tasks."""
    return BytePairEncoder(source, specials)


def _encode(source: str, schema: pa.Schema):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(source)
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets):
                part = batch.slice(low, high - low)
                lists = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
                bounds = np.zeros(len(lists) + 1, np.int32)
                np.cumsum([len(ids) for ids in lists], out=bounds[1:])
                flat = np.fromiter(chain.from_iterable(lists), np.int32, int(bounds[-1]))
                new = {
                    "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                    "decoded": pa.array(map(encoder.decode, lists), pa.string()),
                }
                yield pa.RecordBatch.from_arrays(
                    [new[f.name].cast(f.type) if f.name in new else part.column(f.name).cast(f.type) for f in schema],
                    schema=schema,
                )

    return encode


def encode_byte_pairs(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the token ids of each ``text``, and the text they decode to.

    ``tokenizer_path`` names a byte-level tokenizer's JSON file that the driver can
    read; it travels to the executors with the tasks. No start or end token is
    added, but special tokens whose string stands in a text are recognised. A null
    text counts as empty and has no ids. All columns of ``docs`` stay, and any named
    ``ids`` or ``decoded`` are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    docs = docs.drop("ids", "decoded")
    out = docs.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(_encode(source, to_arrow_schema(out)), out)
