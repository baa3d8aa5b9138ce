"""Mix the sources of a corpus to target weights.

A source is taken whole as often as its target allows; of the last round, the
documents whose hash lies under a threshold are taken. To find a threshold
without sorting documents, their words are summed by the hash's leading bits.
A running sum over this histogram shows the bucket in which the budget ends,
and only that bucket is split by its next bits. A larger budget gives a higher
threshold, so mixes of different sizes are nested, and reruns agree.

Everything here is DataFrame functions; what is joined back to the documents
is one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import saved

#: Bits of the hash per histogram, and how many histograms refine each other.
BUCKET_BITS = 12
LEVELS = 4
HASH_BITS = BUCKET_BITS * LEVELS


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - HASH_BITS)


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Words to take of each source: ``source, source_size, target``.

    Sources in code-point order, null last, get the ``weights`` in turn and share
    the words of the whole corpus by them. No target is over ``most`` times its
    source's size; what that cuts off is shared among the others by weight.
    """
    each = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn(
        "weight", F.element_at(turns, (F.pmod(F.row_number().over(each) - 1, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * float(most))
    # In order of cap per weight, the sources that reach their cap come first.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = sizes.withColumn("share", share).withColumn("at", F.row_number().over(order))
    free = F.when(F.col("cap") > F.col("share") * F.col("weight"), F.struct("at", "share"))
    level = F.coalesce(F.min(free).over(everything)["share"], F.lit(float("inf")))
    return ranked.select(
        "source", "source_size", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def source_thresholds(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """How often each source is taken whole, and the hash under which once more.

    Adds ``rounds`` and ``threshold`` to ``targets``. The last document on the
    boundary is taken if that brings the source nearer to its target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = saved(
        targets.withColumn("rounds", whole.cast("int")).withColumn(
            "budget", F.col("target") - F.col("rounds") * F.col("source_size")
        ),
        "mix-targets",
    )
    hashed = sized.select(F.col("source").alias("of"), "size", _hash(F.col("doc_id"), seed).alias("hash"))
    edges = targets.select("source", "budget", F.lit(0).cast("long").alias("prefix"))
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * BUCKET_BITS
        inside = hashed.join(
            edges,
            F.col("of").eqNullSafe(F.col("source"))
            & (F.shiftrightunsigned("hash", rest + BUCKET_BITS) == F.col("prefix")),
        )
        buckets = inside.groupBy("source", "budget", F.shiftrightunsigned("hash", rest).alias("bucket")).agg(
            F.sum("size").alias("words")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that the budget doesn't cover; without one, all are taken.
        found = (
            buckets.withColumn("upto", upto).where("upto > budget")
            .groupBy("source").agg(F.min(F.struct("bucket", "upto", "words", "budget")).alias("edge"))
            .select(
                "source", F.col("edge.bucket").alias("prefix"), F.col("edge.words").alias("words"),
                (F.col("edge.budget") - (F.col("edge.upto") - F.col("edge.words"))).alias("budget"),
            )
        )
        edges = saved(found, "mix-edges")
    edge = edges.select(
        F.col("source").alias("of"),
        (F.col("prefix") + F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0)).alias("threshold"),
    )
    none = F.when(F.col("budget") > 0, F.lit(1 << HASH_BITS)).otherwise(F.lit(0))
    return saved(
        targets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "rounds", F.coalesce("threshold", none).alias("threshold")
        ),
        "mix-thresholds",
    )


def with_copies(docs: DataFrame, thresholds: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often the mix takes each row."""
    new = ("source_size", "target", "copies")
    limits = thresholds.select(
        F.col("source").alias("_of"), *[F.col(c).alias(f"_{c}") for c in ("source_size", "target", "rounds", "threshold")]
    )
    once_more = F.when(_hash(F.col("doc_id"), seed) < F.col("_threshold"), 1).otherwise(0)
    return docs.drop(*new).join(limits, F.col("source").eqNullSafe(F.col("_of"))).withColumns({
        "source_size": F.col("_source_size"), "target": F.col("_target"), "copies": F.col("_rounds") + once_more,
    }).drop("_of", "_source_size", "_target", "_rounds", "_threshold")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3, seed: int = 0
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; all columns stay. Size
    counts words. Null sources form one source, the last. Rows with the same
    ``doc_id``, also a null one, are taken or left together. An empty table
    gives an empty mix, and sources without any words are left out.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    thresholds = source_thresholds(sized, source_targets(sized, weights, most), seed)
    counted = with_copies(docs.select(F.struct("*").alias("row"), "doc_id", "source"), thresholds, seed)
    return counted.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    ).select("row.*")
