"""Jobs over facility export lines (``facility_csv_lines``,
``facility_tsv_lines``): one row per physical line with ``line_id``,
``file_name`` and the line text ``value``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.numbers import lenient_int as lenient_int_col
from recordflow.functions.text import (
    field_at as field_at_col,
    first_field as first_field_col,
    is_non_blank,
    lowercase as lowercase_col,
    split_fields as split_fields_col,
    strip_trailing_cr,
)
from recordflow.operators import facilities as fac
from recordflow.operators.outcomes import REASON, divert, first_reason
from recordflow.operators.places import coordinate
from recordflow.operators.profiles import distinct_approx
from recordflow.operators.sites import group_sites
from recordflow.session import read_table, scratch_dir
from recordflow.sources.text import csv_records


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facility_csv_lines")


def tsv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facility_tsv_lines")


def facility_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless quote-aware CSV records of the export lines, with ``line_id``."""
    return csv_records(csv_lines(spark, tables_dir), keep=("line_id",))


def first_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text before the first comma of every line; never null."""
    return csv_lines(spark, tables_dir).select(
        "line_id", first_field_col(strip_trailing_cr("value")).alias("first_field")
    )


def non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that have a character outside Java white space."""
    lines = csv_lines(spark, tables_dir).select("line_id", strip_trailing_cr("value").alias("value"))
    return lines.where(is_non_blank("value"))


def lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased, locale-independently."""
    return csv_lines(spark, tables_dir).select("line_id", lowercase_col("value").alias("lowered"))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma field of every line, trailing empty fields dropped."""
    lines = csv_lines(spark, tables_dir)
    return lines.select(
        "line_id", F.posexplode(split_fields_col(strip_trailing_cr("value"))).alias("pos", "field")
    ).select("line_id", F.col("pos").cast("int"), "field")


def field_at(spark: SparkSession, tables_dir: str, index: int = 2) -> DataFrame:
    """Comma field ``index`` of every line; lines without it are diverted."""
    field = field_at_col(split_fields_col(strip_trailing_cr("value")), index)
    tagged = csv_lines(spark, tables_dir).select(
        "line_id", field.alias("field"), first_reason((field.isNull(), "missing_field")).alias(REASON)
    )
    good, _ = divert(tagged, scratch_dir(spark, "field_at"))
    return good


def key_ones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tab-separated line's first field with a count of one; tab-only
    lines are diverted."""
    tagged = fac.key_ones(tsv_lines(spark, tables_dir), keep=("line_id",))
    good, _ = divert(tagged, scratch_dir(spark, "key_ones"))
    return good.select("line_id", "key", F.col("n").cast("int"))


def agency_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies of the tab-separated exports whose lines are split across
    spellings that differ only in case or surrounding white space; tab-only
    lines have no agency and are left out."""
    keys = fac.key_ones(tsv_lines(spark, tables_dir)).where(F.col(REASON).isNull())
    return fac.name_variants(keys)


def agency_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per agency counted per export file, written, then merged.

    The per-file partial counts are a table of their own; the totals add
    them up and equal a direct count.
    """
    tagged = fac.key_ones(tsv_lines(spark, tables_dir), keep=("file_name",))
    good, _ = divert(tagged, scratch_dir(spark, "agency_lines"))
    partial_path = scratch_dir(spark, "agency_partials")
    good.groupBy("file_name", "key").agg(F.count(F.lit(1)).alias("n")).write.mode(
        "overwrite"
    ).parquet(partial_path)
    return fac.count_by_key(spark.read.parquet(partial_path))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the lenient integer in tab field 4 per tab field 0."""
    return fac.count_by_key(fac.tab_count_pairs(tsv_lines(spark, tables_dir)), out="total")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agency and camera count of every record."""
    return facility_records(spark, tables_dir).select("line_id", "_c0", "_c4")


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose provider code exceeds 535000 as a lenient integer."""
    return fac.threshold_filter(facility_records(spark, tables_dir)).select("line_id", "_c0", "_c13")


def prefix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose lot address starts with the province name."""
    return fac.prefix_filter(facility_records(spark, tables_dir)).select("line_id", "_c0", "_c2")


def lenient_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct camera count and provider code with its lenient integer."""
    recs = facility_records(spark, tables_dir)
    inputs = recs.select(F.col("_c4").alias("input")).union(recs.select(F.col("_c13").alias("input"))).distinct()
    return inputs.select("input", lenient_int_col("input").alias("value"))


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient camera count summed per agency over all records."""
    return fac.group_sum(facility_records(spark, tables_dir))


def regional_totals_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional camera totals per province and agency, in one pass."""
    return fac.regional_totals_by_province(facility_records(spark, tables_dir))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 regional totals by agency, printed and returned."""
    top = fac.preview_order(fac.regional_totals(facility_records(spark, tables_dir)), 20)
    top.show(20, truncate=False)
    return top


def facility_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected facility records with their reason.

    Accepted records are written as a clean table and rejected ones to a
    quarantine table, in one pass; the quarantine is returned.
    """
    lines = csv_lines(spark, tables_dir).select("line_id", strip_trailing_cr("value").alias("line"))
    recs = csv_records(lines, column="line", keep=("line_id", "line"))
    tagged = recs.withColumn(REASON, fac.quarantine_reason("line")).drop("line")
    _, bad = divert(tagged, scratch_dir(spark, "facility_quarantine"))
    return bad.select("line_id", REASON)


def title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fac.titles(csv_lines(spark, tables_dir))


def title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each extracted title occurs."""
    return title_lines(spark, tables_dir).groupBy("title").agg(F.count(F.lit(1)).alias("n"))


def title_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct titles."""
    return distinct_approx(title_lines(spark, tables_dir), "title", "n_titles")


def write_titles(titles: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write titles to a text folder, one line each, and read the folder back.

    An existing folder is an error unless ``mode`` says otherwise
    (``"overwrite"``, ``"append"``).
    """
    titles.select(F.col("title").alias("value")).write.mode(mode).text(path)
    return titles.sparkSession.read.text(path)


def text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted titles written to a text folder and read back as lines."""
    return write_titles(title_lines(spark, tables_dir), scratch_dir(spark, "titles"))


def extract_titles(spark: SparkSession, path: str) -> DataFrame:
    """Titles of the export files under ``path``, read as text lines."""
    from recordflow.sources.text import text_scan

    return fac.titles(text_scan(spark, path))


def count_agencies(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Lines per agency of the tab-separated export files under ``path``.

    Tab-only lines are written to ``rejects_path`` with their reason.
    """
    from recordflow.sources.text import text_scan

    tagged = fac.key_ones(text_scan(spark, path))
    good, _ = divert(tagged, rejects_path)
    return fac.count_by_key(good)


def regional_totals_from_files(spark: SparkSession, path: str, prefix: str = fac.DEFAULT_PROVINCE,
                               threshold: int = fac.DEFAULT_THRESHOLD) -> DataFrame:
    """Regional camera totals of the headerless CSV export files under ``path``."""
    from recordflow.sources.text import csv_scan

    return fac.regional_totals(csv_scan(spark, path), prefix, threshold)


def facility_sites(spark: SparkSession, tables_dir: str, metres: float = 50) -> DataFrame:
    """CCTV facilities of all exports, each with the first record of its site.

    A site is what steps of at most ``metres`` connect, so a camera that is listed
    twice counts once. Records without a valid position are left out.
    """
    fields = F.split(strip_trailing_cr("value"), "\t")
    tabbed = tsv_lines(spark, tables_dir).select("line_id", F.get(fields, 10).alias("_c10"), F.get(fields, 11).alias("_c11"))
    places = [
        records.select(
            F.lit(source).alias("source"), "line_id",
            coordinate("_c10", 90).alias("lat"), coordinate("_c11", 180).alias("lon"),
        )
        for source, records in (("csv", facility_records(spark, tables_dir)), ("tsv", tabbed))
    ]
    grouped = group_sites(places[0].unionByName(places[1]), ["source", "line_id"], metres)
    return grouped.select(
        "source", "line_id", F.col("site.source").alias("site_source"), F.col("site.line_id").alias("site_line_id")
    )
