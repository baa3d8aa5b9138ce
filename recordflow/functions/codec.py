"""Byte and text encodings of records and cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

"""Text form of a message, as its producer's ``toString`` prints it."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each malformed sequence becoming U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def render_message(first: Column | str, second: Column | str) -> Column:
    """``KafkaMessage(first=..., second=...)`` with null printed as ``null``.

    Built by concatenation rather than a format string, which would run a
    formatter per row.
    """
    null = F.lit("null")
    return F.concat(
        F.lit("KafkaMessage(first="), F.coalesce(_col(first), null),
        F.lit(", second="), F.coalesce(_col(second), null), F.lit(")"),
    )


def int_bytes(n: Column | str, width: int = 4) -> Column:
    """Big-endian two's complement bytes of an integer: 4 or 8 bytes wide.

    With width 4 only the low 32 bits are kept, so 1 gives ``00000001`` and
    -1 gives ``FFFFFFFF``.
    """
    v = _col(n).cast("long")
    if width == 4:
        return F.unhex(F.lpad(F.hex(v.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    if width == 8:
        return F.unhex(F.lpad(F.hex(v), 16, "0"))
    raise ValueError(f"width must be 4 or 8, not {width}")
