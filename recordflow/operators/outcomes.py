"""Accepting and rejecting rows.

Operators that can meet bad input add a ``reason`` column: null for a
good row, a short code for a bad one. ``on_error`` then decides what
happens to the bad rows:

* ``"fail"`` (the default of the record operators) stops the job with the
  first reason it meets, as the original jobs did;
* ``"reject"`` keeps them, so that a pipeline can divert them to a reject
  table and go on with the rest.

``divert`` writes both kinds in one pass, partitioned by outcome, so the
accepted rows are read back from storage and the rejects are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"
ON_ERROR = ("fail", "reject")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else null."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def fail_on_reason(df: DataFrame, what: str = "row") -> DataFrame:
    """Keep all rows, but fail the job on the first row that has a reason."""
    cond = F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"rejected {what}: "), F.col(REASON)))
    )
    return df.where(cond).drop(REASON)


def apply_on_error(df: DataFrame, on_error: str, what: str = "row") -> DataFrame:
    """``fail``: the accepted rows, failing on a bad one; ``reject``: all rows
    with their ``reason``."""
    check_on_error(on_error)
    if on_error == "fail":
        return fail_on_reason(df, what)
    return df


def accepted(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNull()).drop(REASON)


def rejected(df: DataFrame) -> DataFrame:
    return df.where(F.col(REASON).isNotNull())


def divert(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write tagged rows once to ``path``, split by outcome, and read them back.

    Returns ``(accepted, rejected)``: the accepted rows without ``reason``
    and the rejected rows with it. Reading back from the written table also
    cuts the lineage, so later steps do not recompute the input.
    """
    spark = df.sparkSession
    outcome = F.when(F.col(REASON).isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    df.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    back = spark.read.schema(df.schema.add("outcome", "string")).parquet(path)
    good = back.where(F.col("outcome") == "accepted").drop("outcome", REASON)
    bad = back.where(F.col("outcome") == "rejected").drop("outcome")
    return good, bad
