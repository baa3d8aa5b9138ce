"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import saved


def _pointed(edges: DataFrame) -> DataFrame:
    """``high, low`` of each edge once, loops left out."""
    return edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a``, ``b``), named by its smallest node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest it knows. Distances to the component's smallest node shrink quickly,
    and the rounds end when no edge changes. Tables between rounds lie in shared
    storage; only two numbers per round reach the driver.
    """
    edges, before = saved(_pointed(edges), "edges"), None
    while True:
        both = edges.select("high", "low").union(edges.select("low", "high")).toDF("at", "next")
        least = both.groupBy(F.col("at").alias("of")).agg(F.min("next").alias("least"))
        least = least.select("of", F.least("of", "least").alias("least"))
        larger = both.where("next > at").join(least, F.col("at") == F.col("of"))
        edges = _pointed(larger.select(F.col("next").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        smaller = edges.join(least, F.col("high") == F.col("of"))
        edges = saved(
            _pointed(
                smaller.select(F.col("low").alias("a"), F.col("least").alias("b"))
                .union(smaller.select(F.col("high").alias("a"), F.col("least").alias("b")))
            ),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hung = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return hung.union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
