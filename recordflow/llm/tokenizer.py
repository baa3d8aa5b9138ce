"""Encode and decode text with a SentencePiece model of merge type.

Merging the best pair again and again takes many passes over a text. This
encoder finds the same pieces from left to right:

* An Aho-Corasick automaton lists the pieces that match at each position.
* The longest is tried first. It may follow the previous piece only if the two
  are compatible: merging their joined text from scratch gives the same two
  pieces again.
* If none fits, the encoder steps back, and a bitfield keeps the positions
  that lead nowhere, so that none is tried twice.

A sequence whose neighbours are all compatible is the one that merging finds,
because merges on two sides of a boundary never affect each other until one
crosses it. No piece holds a space after another character, so a text is
encoded line by line and word by word, and words seen before come from a cache of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.texts import WordCache, row_groups, text_buffer

#: The character that stands for a space in pieces.
SPACE = "▁"

#: What often closes a word.
PUNCTUATION = ".,;:!?%&*#$"

#: Words and pairs kept per worker.
CACHED = 250_000

#: Longer words are first cut where no piece can hold both neighbours.
LONG_WORD = 4096

NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceEncoder:
    """The pieces of a model, with exact encoding and decoding.

    Takes the serialised model. Models of another type, or with a normaliser
    that changes text, raise ValueError.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        proto = model_pb2.ModelProto.FromString(model)
        normal, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if trainer.model_type != 2 or not trainer.byte_fallback or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("a merge-type model with byte pieces and no user-defined ones is needed")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("the model's normaliser must leave text unchanged but for a space before it")
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces must hold spaces only at their start")
        if any("\n" in p for p in self.ids):
            raise ValueError("pieces must not hold line ends")
        self.pairs = {a + b for p in self.ids for a, b in zip(p, p[1:])}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.end_id = next(i for i, p in enumerate(proto.pieces) if p.piece == trainer.eos_piece)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.texts = [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
            else b"" if p.type == CONTROL
            else trainer.unk_surface.encode() if p.type == UNKNOWN
            else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:  # a single character always matches, at worst spelled in bytes
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = lru_cache(CACHED)(self._compatible)
        self.word = WordCache(self._word, CACHED)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        return self.merged(left + right) == ([left, right] if left else [right])

    def _word(self, word: str) -> tuple[int, ...]:
        """The ids of one word and the space before it. After a line feed, there is none.

        Further spaces are written as ``SPACE``. No merge joins two characters that
        stand side by side in no piece, so closing punctuation often stands apart,
        and the bare word may be known.
        """
        text = word[1:] if word.startswith("\n") else SPACE + word
        bare = text.rstrip(PUNCTUATION)
        if bare and len(bare) < len(text) and text[len(bare) - 1:len(bare) + 1] not in self.pairs:
            return self.word[word[:len(bare) - len(text)]] + self.word["\n" + text[len(bare):]]
        if len(text) > LONG_WORD:
            cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.pairs]
            return tuple(chain.from_iterable(self._part(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])))
        return self._part(text)

    def _part(self, text: str) -> tuple[int, ...]:
        size = len(text)
        choices = [[character] for character in text]  # pieces that match, longest last
        for last, piece in self.automaton.iter(text):
            choices[last - len(piece) + 1].append(piece)
        failed = bytearray(size // 8 + 1)
        parts: list[str] = []
        compatible, before, at = self.compatible, "", 0
        while at < size:
            here = choices[at]
            while here:
                part = here.pop()
                end = at + len(part)
                if not failed[end >> 3] >> (end & 7) & 1 and compatible(before, part):
                    parts.append(part)
                    before, at = part, end
                    break
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(parts.pop())
                before = parts[-1] if parts else ""
        out: list[int] = []
        for part in parts:
            known = self.ids.get(part)
            if known is None:
                out.extend(self.bytes[b] for b in part.encode())
            else:
                out.append(known)
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without a start or end id."""
        if not text:
            return []
        out: list[int] = []
        add, word = out.extend, self.word
        lines = text.replace(SPACE, " ").split("\n")
        lines[0] = " " + lines[0]
        for number, line in enumerate(lines):
            if number:
                out.append(self.bytes[10])
            first, *parts = line.split(" ")
            if first:
                add(word["\n" + first])
            spaces = ""
            for part in parts:
                if not part:
                    spaces += SPACE
                elif spaces:
                    add(word[spaces + part])
                    spaces = ""
                else:
                    add(word[part])
            if spaces:
                add(word[spaces[1:]])
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding put before it is left out."""
        out = b"".join(map(self.texts.__getitem__, ids))
        return out.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, with its caches, for all its tasks."""
    return PieceEncoder(model)


def _encode(model: bytes, with_end: bool, schema: pa.Schema):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        end = [encoder.end_id] if with_end else []
        for batch in batches:
            _, offsets = text_buffer(batch.column("text"))
            for low, high in row_groups(offsets):
                part = batch.slice(low, high - low)
                ids: list[int] = []
                bounds, decoded = [0], []
                for text in part.column("text").to_pylist():
                    own = encoder.encode(text or "") + end
                    ids += own
                    bounds.append(len(ids))
                    decoded.append(encoder.decode(own))
                new = {
                    "ids": pa.ListArray.from_arrays(
                        pa.array(np.array(bounds, np.int32)), pa.array(np.array(ids, np.int32))
                    ),
                    "decoded": pa.array(decoded, pa.string()),
                }
                yield pa.RecordBatch.from_arrays(
                    [new[f.name].cast(f.type) if f.name in new else part.column(f.name).cast(f.type) for f in schema],
                    schema=schema,
                )

    return encode


def encode_texts(docs: DataFrame, model_path: str, with_end: bool = True) -> DataFrame:
    """Add the piece ids of each ``text``, and the text they decode to.

    ``model_path`` names a SentencePiece model file that the driver can read; it
    travels to the executors with the tasks. ``ids`` ends with the end id if
    ``with_end``. ``decoded`` equals the text unless that holds the character
    U+2581, which stands for a space. A null text counts as empty. All columns
    of ``docs`` stay, and any named ``ids`` or ``decoded`` are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("ids", "decoded")
    out = docs.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit(None).cast("string")}).schema
    return docs.mapInArrow(_encode(model, with_end, to_arrow_schema(out)), out)
