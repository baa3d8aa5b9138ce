"""Dense sequence numbers in source-position order.

A global ``row_number()`` sends every row through one task. Instead rows
are cut into buckets of consecutive positions: ``(leading columns,
position div bucket_size)``. Each bucket is counted (a map-side-combined
aggregate whose result has one row per bucket), a running sum over that
small table gives every bucket its first number, and the row number
within the bucket is added. The result equals a global ``row_number`` but
the big data is shuffled once, by bucket, so a hot source partition is
spread over many tasks.

The bucket table is joined back on the bucket keys. The numbered rows are
already hash-partitioned by those keys (the window's shuffle), so the join
adds no second shuffle of the big side; adaptive execution measures the
bucket table at run time and broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.codec import int_bytes

DEFAULT_BUCKET_SIZE = 1 << 20
"""Rows per bucket: small enough that a hot source partition is spread over
many tasks, large enough that the bucket table - one row per bucket, given
its running sum in one task - stays near a million rows for 10^12 records."""
INT32_MAX = 2_147_483_647


def _filler(dtype: T.DataType) -> Column:
    """A non-null stand-in of a column's type, used beside a null flag."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit(bytearray())
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.to_date(F.lit("1970-01-01"))
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    raise TypeError(f"cannot order by a column of type {dtype.simpleString()}")


LONG_MIN = -(1 << 63)


def bucket_keys(df: DataFrame, lead: list[str], position: str, bucket_size: int):
    """Add non-null grouping keys for ``(lead..., position div bucket_size)``.

    Grouping and joining on the keys must keep rows with null keys, and
    ordering by them must put nulls first, as Spark's ascending order does.
    The bucket and 8-, 16- and 32-bit lead columns become BIGINTs with null
    as the smallest BIGINT, which no real value can equal. Other columns
    become a flag ``is null`` and the value with nulls replaced, ordered
    flag descending, then value. Returns ``(frame, key columns, order
    expressions)``.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols, keys, order = [], [], []
    # Integer division, exact for any BIGINT position; the quotient is never the smallest BIGINT.
    bucket = F.expr(f"`{position}` div {int(bucket_size)}")
    parts = [(F.col(c), types[c]) for c in lead] + [(bucket, None)]
    for i, (expr, dtype) in enumerate(parts):
        value = f"_k{i}"
        if dtype is None or isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
            cols.append(F.coalesce(expr.cast("long"), F.lit(LONG_MIN)).alias(value))
            keys.append(value)
            order.append(F.col(value).asc())
            continue
        flag = f"_k{i}_null"
        cols += [expr.isNull().alias(flag), F.coalesce(expr, _filler(dtype)).alias(value)]
        keys += [flag, value]
        order += [F.col(flag).desc(), F.col(value).asc()]
    return df.select("*", *cols), keys, order


def sequence_keys(
    df: DataFrame,
    lead: list[str],
    position: str,
    start: int | Column = 0,
    seq: str = "seq",
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``(lead..., position)`` order.

    ``position`` must be an integer column. Nulls sort first, and rows with
    null keys are numbered like any other. Rows equal in the order columns
    get consecutive numbers in either order. The numbering does not depend
    on how ``df`` is partitioned.
    """
    keyed, keys, order = bucket_keys(df, lead, position, bucket_size)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys).orderBy(position)
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(bases, keys)
        .withColumn(seq, (start_col + F.col("_base") + F.col("_rn")).cast("long"))
        .drop(*keys, "_base", "_rn")
    )


def checked_row_key(seq: Column | str, width: int = 4) -> Column:
    """Row key bytes of a sequence number.

    Four bytes hold numbers up to 2147483647; a larger one fails the job,
    since it would wrap onto earlier keys. Eight bytes hold any ``BIGINT``.
    """
    s = F.col(seq) if isinstance(seq, str) else seq
    if width == 4:
        return F.when(s <= F.lit(INT32_MAX), int_bytes(s, 4)).otherwise(
            F.raise_error(F.concat(F.lit("sequence number exceeds 4-byte row keys: "), s.cast("string")))
        )
    return int_bytes(s, width)
