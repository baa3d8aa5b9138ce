"""Each job over whole tables: its columns, and one row for each that it promises one for.

The tables are made up for the tests and hold nulls, empty and repeated texts.
"""

from __future__ import annotations

import random

import pytest

from recordflow.llm import queries

DIGEST = "ids_sha256 string, decoded_sha256 string"
SCORES = "doc_id bigint, held_out boolean, score double, predicted int"
PER_DOCUMENT = {
    "piece_ids": f"doc_id bigint, n_tokens bigint, {DIGEST}",
    "byte_pair_ids": f"doc_id bigint, n_tokens bigint, {DIGEST}",
    "token_alignment": "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                       "count_sum bigint, groups_sha256 string",
    "repeated_bytes": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "similar_texts": "doc_id bigint, n_shingles bigint, component_id bigint",
    "toxicity_scores": SCORES,
    "quality_scores": SCORES,
}
RANKED = {
    "near_vectors": ("query_id bigint, rank int, vec_id bigint, score double", 3 * 20),
    "top_vectors": ("query_id bigint, rank int, vec_id bigint, score bigint", 1 * 5),
    "benchmark_matches": ("item_id bigint, rank int, doc_id bigint, score bigint", None),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, pick = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    words = ["".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(80)]
    texts = [" ".join(pick.choices(words, k=pick.randrange(1, 120))) for _ in range(36)] + [None, "", "가 \u00e9\u200b", None]
    texts[7] = texts[3]
    made = {
        "documents": ([(i, text, "en", [None, "a", "b"][i % 3], len(text or "")) for i, text in enumerate(texts)],
                      "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, i % 2, i % 3 // 2) for i in range(40)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, " ".join(words[:9])), (2, None), (3, "")], "item_id long, text string"),
        "embeddings": ([(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(1, 45)] + [(50, None), (100, [1.0] * 8)],
                       "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def columns(result) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in result.dtypes)


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_jobs_that_return_a_row_for_each_document(spark, tables, name):
    result = getattr(queries, name)(spark, tables)
    assert columns(result).startswith(PER_DOCUMENT[name])
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == list(range(40))
    assert not any(value is None for row in rows for value in row)


@pytest.mark.parametrize("name", RANKED)
def test_jobs_that_return_ranked_rows(spark, tables, name):
    schema, count = RANKED[name]
    result = getattr(queries, name)(spark, tables)
    assert columns(result).startswith(schema)
    rows, ranks = result.collect(), {}
    for row in sorted(rows, key=lambda row: row.rank):
        ranks.setdefault(row[0], []).append((row.rank, row.score))
    for found in ranks.values():
        assert [rank for rank, _ in found] == list(range(1, len(found) + 1))
        assert [score for _, score in found] == sorted((score for _, score in found), reverse=True)
    assert rows and count in (None, len(rows))
