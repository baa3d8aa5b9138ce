"""Facility exports: keys, counts, filters and totals.

Exports list CCTV facilities, one per line. By position, field 0 is the
managing agency, field 2 the lot address (starting with a province name),
field 4 the camera count and field 13 the provider code. Lines come as
text (``value``) or parsed into positional string columns ``_c0`` ...
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.numbers import lenient_int
from recordflow.functions.text import (
    WHITESPACE_CLASS,
    field_at,
    first_field,
    first_tab_field,
    is_non_blank,
    is_only,
    lowercase,
    regex_quote,
    split_fields,
    strip_trailing_cr,
)
from recordflow.operators.outcomes import REASON, first_reason
from recordflow.sources.text import csv_columns, parse_csv

DEFAULT_PROVINCE = "경상남도"
DEFAULT_THRESHOLD = 535000

#: A field that no export holds, appended to count the fields before it.
FIELD_MARKER = "\u0001end"

# Korean first-level administrative divisions, as address prefixes.
PROVINCES = [
    "서울특별시", "부산광역시", "대구광역시", "인천광역시", "광주광역시", "대전광역시",
    "울산광역시", "세종특별자치시", "경기도", "강원특별자치도", "충청북도", "충청남도",
    "전북특별자치도", "전라남도", "경상북도", "경상남도", "제주특별자치도",
]

MIN_FIELDS = 14
"""Fields a complete facility record has at least (``_c0`` to ``_c13``)."""


def key_ones(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Emit each tab-separated line's first field with a count of one.

    A trailing carriage return is removed first. The key is the text before
    the first tab (the whole line without one, the empty string for an
    empty line); case and white space are kept. A non-empty line of only
    tabs has no field 0 and is tagged ``tab_only``. Returns ``keep``,
    ``key``, ``n`` and ``reason``.
    """
    line = strip_trailing_cr("value")
    return lines.select(
        *keep,
        first_tab_field(line).alias("key"),
        F.lit(1).alias("n"),
        first_reason((is_only(line, "\t"), "tab_only")).alias(REASON),
    )


def count_by_key(pairs: DataFrame, key: str = "key", n: str = "n", out: str = "n") -> DataFrame:
    """Add up the integer counts of each key as a 64-bit total.

    The counts need not be 1, so this also merges partial counts. Spark
    combines counts inside each task before the shuffle, so a hot key costs
    one row per task. Null counts are skipped.
    """
    return pairs.groupBy(key).agg(F.sum(F.col(n).cast("long")).alias(out))


def tab_count_pairs(lines: DataFrame, index: int = 4) -> DataFrame:
    """``(key, n)`` pairs: tab field 0 and the lenient integer of field ``index``.

    Lines without that field or with a null integer give no pair.
    """
    fields = split_fields(strip_trailing_cr("value"), "\t")
    return (
        lines.select(field_at(fields, 0).alias("key"), lenient_int(field_at(fields, index)).alias("n"))
        .where(F.col("n").isNotNull())
    )


def threshold_filter(records: DataFrame, column: str = "_c13", threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Keep records whose column, read as a lenient integer, exceeds ``threshold``."""
    return records.where(lenient_int(column) > F.lit(threshold))


def prefix_filter(records: DataFrame, column: str = "_c2", prefix: str = DEFAULT_PROVINCE) -> DataFrame:
    """Keep records whose column starts with ``prefix``: case-sensitive, untrimmed."""
    return records.where(F.col(column).startswith(prefix))


def group_sum(records: DataFrame, key: str = "_c0", measure: str = "_c4") -> DataFrame:
    """SQL sum of the lenient integer ``measure`` per ``key`` as ``agency, total``.

    Nulls are skipped, an all-null group totals null, and a null key is its
    own group.
    """
    return records.groupBy(F.col(key).alias("agency")).agg(
        F.sum(lenient_int(measure).cast("long")).alias("total")
    )


def regional_totals(records: DataFrame, prefix: str = DEFAULT_PROVINCE,
                    threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Camera totals per agency over records in one province above a code threshold."""
    return group_sum(threshold_filter(prefix_filter(records, "_c2", prefix), "_c13", threshold))


def province_of(address: Column | str, provinces: list[str] = PROVINCES) -> Column:
    """The first province whose name starts the address, else null."""
    a = F.col(address) if isinstance(address, str) else address
    # One expression that names the address once, so that filters parse a record once.
    return F.nullif(F.regexp_extract(a, "^(" + "|".join(map(regex_quote, provinces)) + ")", 1), F.lit(""))


def regional_totals_by_province(records: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                                provinces: list[str] = PROVINCES) -> DataFrame:
    """Regional totals of every province at once: ``province, agency, total``.

    One pass and one shuffle for all provinces, instead of one query each.
    """
    # The cheap prefix test runs first, so the lenient cast only sees records of a province.
    in_province = records.withColumn("province", province_of("_c2", provinces)).where(F.col("province").isNotNull())
    return threshold_filter(in_province, "_c13", threshold).groupBy(
        "province", F.col("_c0").alias("agency")
    ).agg(F.sum(lenient_int("_c4").cast("long")).alias("total"))


def preview_order(totals: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` totals by agency, null first, then UTF-8 byte order."""
    return totals.orderBy(F.col("agency").asc_nulls_first()).limit(n)


def titles(lines: DataFrame, column: str = "value") -> DataFrame:
    """One lower-cased title per line whose first comma field is not blank.

    The first field is the text before the first comma (quotes mean
    nothing), after removing a trailing carriage return. Lines whose first
    field is only Java white space are dropped; titles are not trimmed.
    """
    first = first_field(strip_trailing_cr(column))
    return lines.select(first.alias("_first")).where(is_non_blank("_first")).select(
        lowercase("_first").alias("title")
    )


def has_csv_fields(line: Column | str, count: int) -> Column:
    """True if the CSV parser finds at least ``count`` fields in the line.

    A marker is appended as one more field. Where it ends up among the first
    ``count`` fields tells how many came before; an unclosed quote takes it in.
    """
    c = F.col(line) if isinstance(line, str) else line
    fields = parse_csv(F.concat(c, F.lit("," + FIELD_MARKER)), count)

    def ends_early(record: Column) -> Column:
        *others, last = [record[name] for name in csv_columns(count)]
        early = [F.coalesce(field.endswith(FIELD_MARKER), F.lit(False)) for field in others]
        return reduce(lambda a, b: a | b, early, F.coalesce(last == FIELD_MARKER, F.lit(False)))

    return ~F.get(F.transform(F.array(fields), ends_early), F.lit(0))


def quarantine_reason(line: Column | str) -> Column:
    """Why a parsed facility record is unusable, or null.

    First match wins: ``too_few_fields`` (under 14 fields),
    ``blank_agency`` (``_c0`` null or white space), ``bad_count`` (lenient
    ``_c4`` null or negative), ``bad_code`` (lenient ``_c13`` null).
    """
    count = lenient_int("_c4")
    return first_reason(
        (~has_csv_fields(line, MIN_FIELDS), "too_few_fields"),
        (~is_non_blank("_c0"), "blank_agency"),
        (count.isNull() | (count < 0), "bad_count"),
        (lenient_int("_c13").isNull(), "bad_code"),
    )


def trim_blank(c: Column | str) -> Column:
    """Remove leading and trailing Java white space (tab, U+3000 and the like)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(s, f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\\z", "")


def name_variants(keys: DataFrame, key: str = "key") -> DataFrame:
    """Names that occur in more than one spelling once case and surrounding
    white space are ignored: ``agency`` (trimmed, lower-cased), ``n_lines``,
    ``n_variants`` and the least and greatest spelling. Null keys are skipped.

    One aggregate per normalised name, with the distinct spellings counted
    per name and spelling first, so a hot name is reduced inside each task.
    """
    named = keys.where(F.col(key).isNotNull()).select(
        lowercase(trim_blank(key)).alias("agency"), F.col(key).alias("variant")
    )
    per_variant = named.groupBy("agency", "variant").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy("agency")
        .agg(
            F.sum("n").cast("long").alias("n_lines"),
            F.count(F.lit(1)).cast("long").alias("n_variants"),
            F.min("variant").alias("first_variant"),
            F.max("variant").alias("last_variant"),
        )
        .where(F.col("n_variants") > 1)
    )
