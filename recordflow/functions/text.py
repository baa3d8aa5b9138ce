"""Text functions: splitting, field access, blank tests and case folding.

The record formats handled here were produced by Java tools, so a few rules
follow Java rather than Spark:

* Splitting drops *trailing* empty fields (``a,b,,`` has two fields, ``,,,``
  none, and the empty string one), while Spark's ``split`` keeps them.
* "Blank" means made only of Java white space (``Character.isWhitespace``):
  tab, line breaks, the ASCII separators, space and the Unicode space
  separators except the no-break ones.  U+00A0 is *not* blank, U+3000 is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java white space as a regex character class body: U+0009-U+000D,
# U+001C-U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029,
# U+205F and U+3000 (the no-break spaces U+00A0, U+2007, U+202F are excluded).
WHITESPACE_CLASS = r"\x09-\x0d\x1c-\x20\u1680\u2000-\u2006\u2008-\u200a\u2028\u2029\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_quote(literal: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in literal)


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, as left by CRLF files."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c: Column | str, delimiter: str = ",") -> Column:
    """Split on a literal delimiter and drop trailing empty fields.

    Returns ``[""]`` for the empty string, ``[]`` for a string made only of
    delimiters and null for null. Leading and inner empty fields are kept.
    """
    s = _col(c)
    d = regex_quote(delimiter)
    if len(delimiter) == 1:
        # A one-character delimiter is trimmed without a regular expression.
        trimmed = F.rtrim(s, F.lit(delimiter))
    else:
        trimmed = F.regexp_replace(s, f"(?:{d})+\\z", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, d, -1))
    )


def field_at(fields: Column | str, index: int) -> Column:
    """Zero-based element of a split; null when the field does not exist."""
    return F.get(_col(fields), index)


def first_field(c: Column | str, delimiter: str = ",") -> Column:
    """Text before the first delimiter, the whole line without one, and the
    empty string for an empty, leading-delimiter or null line. Never null."""
    return F.coalesce(F.substring_index(_col(c), delimiter, 1), F.lit(""))


def first_tab_field(c: Column | str) -> Column:
    """Text before the first tab, or the whole line (null stays null)."""
    return F.substring_index(_col(c), "\t", 1)


def is_only(c: Column | str, delimiter: str) -> Column:
    """True for a non-empty string made only of the delimiter."""
    s = _col(c)
    if len(delimiter) == 1:
        return (s != "") & (F.rtrim(s, F.lit(delimiter)) == "")
    return s.rlike(f"^(?:{regex_quote(delimiter)})+\\z")


def is_non_blank(c: Column | str) -> Column:
    """True when the string has a character outside Java white space.

    Null and empty strings are blank, so the result is never null.
    """
    return F.coalesce(_col(c).rlike(f"[^{WHITESPACE_CLASS}]"), F.lit(False))


def lowercase(c: Column | str) -> Column:
    """Locale-independent Unicode lower-casing, character by character; nothing is trimmed."""
    # In a whole word a final capital sigma would become another letter.
    return F.lower(F.translate(_col(c), "Σ", "σ"))
