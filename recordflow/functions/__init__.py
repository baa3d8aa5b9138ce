"""Scalar column expressions. All are built from ``pyspark.sql.functions``,
so they stay inside whole-stage code generation and never run Python per row."""

from recordflow.functions.text import (
    WHITESPACE_CLASS,
    field_at,
    first_field,
    first_tab_field,
    is_non_blank,
    is_only,
    lowercase,
    split_fields,
    strip_trailing_cr,
)
from recordflow.functions.codec import decode_utf8, int_bytes, render_message

__all__ = [
    "WHITESPACE_CLASS",
    "decode_utf8",
    "field_at",
    "first_field",
    "first_tab_field",
    "int_bytes",
    "is_non_blank",
    "is_only",
    "lowercase",
    "render_message",
    "split_fields",
    "strip_trailing_cr",
]
