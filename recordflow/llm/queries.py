"""Jobs of ``(spark, tables_dir)`` that run the operators over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.alignment import align_tokens, count_links, weigh_links
from recordflow.llm.byte_pairs import encode_byte_pairs
from recordflow.llm.exact_top import exact_top, scaled
from recordflow.llm.labelled import fold_of, training_rows
from recordflow.llm.licenses import scan_licenses
from recordflow.llm.mixing import source_targets, source_thresholds, with_copies, word_count
from recordflow.llm.nearest import nearest_neighbours
from recordflow.llm.quality import fit_quality, score_quality
from recordflow.llm.ranking import rank_documents
from recordflow.llm.repeated_bytes import remove_repeated_bytes
from recordflow.llm.repeated_passages import remove_repeated_passages
from recordflow.llm.similar_sets import similar_documents
from recordflow.llm.tokenizer import encode_texts
from recordflow.llm.toxicity import learn_lexicon, score_toxicity
from recordflow.llm.vectors import all_finite
from recordflow.session import read_table, saved

#: Labelled documents that a classifier learns from, at most.
TRAINING_ROWS = 10_000


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once 400-byte strings found elsewhere are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_bytes(docs, 400)
    return cut.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once 50-word passages of earlier ones are cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, 50, joined=True)
    return cut.select(
        "doc_id", "n_words", "n_removed",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = encode_byte_pairs(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens of two tokenizers fit together, and how common their links are."""
    docs, folder = read_table(spark, tables_dir, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = saved(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links", "times"), "aligned-tokens"
    )
    weighed = weigh_links(kept, saved(count_links(kept), "link-counts"))
    return weighed.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    thresholds = source_thresholds(sized, source_targets(sized))
    return with_copies(sized, thresholds).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors of highest inner product for every 50th embedding, in whole steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").where(all_finite(F.col("embedding")))
    vectors = vectors.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return exact_top(vectors, vectors.where("vec_id % 50 = 0"), 5)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 5-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), 5, 80)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that documents carry or quote."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a lexicon learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(training_rows(docs, read_table(spark, tables_dir, "labels"), "toxic", TRAINING_ROWS))
    return score_toxicity(docs, lexicon).select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, by a classifier fitted to four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(training_rows(docs, read_table(spark, tables_dir, "labels"), "quality", TRAINING_ROWS))
    return score_quality(docs, model).select(
        "doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most terms with each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 50)
