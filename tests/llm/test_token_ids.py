"""Byte-level token ids and token alignment against the tokenizers' own libraries, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.llm import alignment
from recordflow.llm.byte_pairs import BytePairEncoder, encode_byte_pairs
from recordflow.llm.queries import byte_pair_ids, token_alignment

SCHEMA = "doc_id long, text string, ids string, links string, n_a int"


@pytest.fixture(scope="module")
def byte_pair_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(byte_pair_path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_pair_path)


@pytest.fixture(scope="module")
def rows():
    """Random texts of words, marks, scripts and white space, with odd rows and long ones."""
    pick = random.Random(3)
    parts = ["the", "The", " ", " ", " ", "  ", "\n", "\t", "'s", "'Re", "2026", "½", "é", "日本", "한국", "!?", "...",
             "　", " ", "\x1c", "\x00", "�", "😀", "࢏", "\U00010940", "_", "reading", "isn't"]
    texts = [None, "", " ", "a", "\n\n", "the <|endoftext|> end", "<|endoftext|>", "under▁score", "x" * 30_000,
             "ab=" * 5_000, "".join(pick.choice(parts) for _ in range(40_000))]
    texts += ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(300)]
    texts += texts[20:24]
    return [(i, text, "clash", "clash", 1) for i, text in enumerate(texts)] + [(None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_byte_pair_ids_equal_the_library(docs, rows, byte_pair_path, library):
    got = {r.doc_id: r for r in encode_byte_pairs(docs, byte_pair_path).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == ids
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_words_merge_alike_beyond_the_cache_and_in_packed_arrays(byte_pair_path, library, monkeypatch):
    monkeypatch.setattr("recordflow.llm.byte_pairs.CACHED_WORDS", 3)
    monkeypatch.setattr("recordflow.llm.byte_pairs.PACKED", 8)
    with open(byte_pair_path, encoding="utf-8") as file:
        encoder = BytePairEncoder(file.read())
    text = "several unusual words tokenised beyond whatever a tiny cache holds"
    assert encoder.encode(text) == library.encode(text).ids
    assert len(encoder.words) <= 3


def test_tokenizers_that_change_text_are_refused(byte_pair_path):
    with open(byte_pair_path, encoding="utf-8") as file:
        source = file.read()
    with pytest.raises(ValueError):
        BytePairEncoder(source.replace('"add_prefix_space":false', '"add_prefix_space":true', 1)
                        .replace('"add_prefix_space": false', '"add_prefix_space": true', 1))


def brute_force(texts, byte_pair_path, piece_path):
    """Groups and links by comparing all tokens of a text with each other."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(byte_pair_path)
    first.encode_special_tokens = True
    with open(byte_pair_path, encoding="utf-8") as file:
        spelled = BytePairEncoder(file.read()).texts
    second = sentencepiece.SentencePieceProcessor(model_file=piece_path)

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, size_of):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(size_of(i))))
        return out

    found = []
    for text in texts:
        a, b = first.encode(" " + text, add_special_tokens=False).ids if text else [], second.encode(text or "")
        want = f" {text}".encode() if text else b""
        if b"".join(spelled[i] for i in a) != want or b"".join(map(piece_bytes, b)) != want:
            a, b = [], []
        a, b = spans(a, spelled.__getitem__), spans(b, piece_bytes)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, _, end in side if low < end <= cut) for side in (a, b)))
            low = cut
        links = [(i, j) for i, start, end in a for j, other, last in b if start < last and other < end]
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("common", [alignment.COMMON_LINKS, 20, 0])
def test_aligned_tokens_equal_brute_force(docs, rows, byte_pair_path, piece_path, common):
    few = [r for r in rows if len(r[1] or "") < 3_000]
    aligned = alignment.align_tokens(docs.where("coalesce(length(text), 0) < 3000"), byte_pair_path, piece_path)
    weighed = alignment.weigh_links(aligned, alignment.count_links(aligned), common)
    got = {
        r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum,
                   hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
        for r in weighed.collect()
    }
    want = brute_force([text for _, text, *_ in few], byte_pair_path, piece_path)
    assert got == dict(zip([doc_id for doc_id, *_ in few], want))


def test_a_long_text_is_aligned_whole(docs, byte_pair_path, piece_path):
    long = alignment.align_tokens(docs.where("length(text) > 20000"), byte_pair_path, piece_path)
    assert long.count() == 2
    for row in long.select("n_a", "n_b", "n_groups", "n_links", "text", "groups").collect():
        assert row.n_links == row.n_a + row.n_b - row.n_groups
        assert row.groups.count(";") == row.n_groups - 1


def test_jobs_return_one_row_per_document(spark, docs, rows, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ids = byte_pair_ids(spark, str(tmp_path))
    assert ids.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert ids.where(F.col("decoded_sha256").isNotNull()).count() == len(rows)
    empty = ids.where("doc_id = 0").first()
    assert (empty.n_tokens, empty.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
    aligned = token_alignment(spark, str(tmp_path))
    assert aligned.columns == [
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    ]
    assert aligned.count() == len(rows)
    assert tuple(aligned.where("doc_id = 0").first())[1:] == (0, 0, 0, 0, 0, 0, "")


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert byte_pair_ids(spark, str(tmp_path)).count() == 0
    assert token_alignment(spark, str(tmp_path)).count() == 0
