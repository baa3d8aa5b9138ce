"""Labelled documents to learn from, and the folds that keep some of them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold, from a checksum of its id; fold 0 is held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """Texts and 0/1 labels of at most ``most`` labelled documents outside fold 0.

    They are a sample by hash, the same on each run. Only that bounded list of ids
    is broadcast, so the documents aren't shuffled. Null labels and texts are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & (fold_of(F.col("doc_id")) != 0))
        .select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled").limit(most)
    )
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")
    )
    return [(row.text, row._label) for row in found.select("doc_id", "text", "_label").orderBy("doc_id").collect()]
