"""Turn raw documents into token ids, stage by stage.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on what the one before it kept. ``run`` writes every step's result to the
session's shared scratch folder and reads it back, so a lost executor costs at
most one step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.labelled import training_rows
from recordflow.llm.mixing import mix_sources
from recordflow.llm.queries import TRAINING_ROWS
from recordflow.llm.repeated_passages import remove_repeated_passages
from recordflow.llm.similar_sets import similar_documents
from recordflow.llm.texts import document_key
from recordflow.llm.tokenizer import encode_texts
from recordflow.llm.toxicity import learn_lexicon, score_toxicity
from recordflow.session import read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels doesn't call toxic.

    Null and empty texts hold no insults and stay.
    """
    lexicon = learn_lexicon(training_rows(docs, read_table(spark, tables_dir, "labels"), "toxic", TRAINING_ROWS))
    return score_toxicity(docs, lexicon).where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its 5-word shingles.

    It is the one with the smallest id. Documents without an id come last, and of
    several under one id any one stays. Texts without words have no copies and all stay.
    """
    row = F.struct(document_key(docs).alias("key"), F.xxhash64(*docs.columns).alias("content"))
    groups = similar_documents(docs.select(row.alias("doc_id"), "text"), 5, 80)
    # Rows that are equal in all columns share their key, so one of them is picked at the end.
    repeated = (F.count("*") > 1) & (F.max("n_shingles") > 0)
    first = saved(
        groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("_first")).agg(repeated.alias("_repeated")),
        "first-documents",
    )
    kept = docs.withColumn("_row", row).join(first, F.col("_row") == F.col("_first"))
    single = kept.where("_repeated").dropDuplicates(["_row"])
    return kept.where("not _repeated").union(single).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 50-word passages that earlier ones hold; emptied ones go.

    Texts that were null or empty before stay. ``n_chars`` follows the text, where there is one.
    """
    cut = remove_repeated_passages(docs, 50)
    emptied = (F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words"))
    cut = cut.where(~emptied)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weight takes them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with an end id. A null text has only that."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs.select("doc_id", "source", "text"), model).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the corpus in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
