"""Text and CSV folders read as lines and as positional string records.

CSV exports are read line by line and each line is parsed on its own with
Spark's CSV parser (``from_csv``): comma-separated, double quotes enclose
a field and a doubled quote stands for one. Reading lines first keeps
every non-empty line as a record, white-space-only lines included, which
the file-level CSV reader would silently drop. Files split across tasks
at any byte offset, so a large export is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import strip_trailing_cr

DEFAULT_CSV_COLUMNS = 15

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
"""Options of the CSV parser: quote-aware, doubled quotes, no header."""


def csv_schema(n_columns: int = DEFAULT_CSV_COLUMNS) -> str:
    """DDL of ``n_columns`` positional string columns ``_c0``, ``_c1``, ..."""
    return ", ".join(f"_c{i} STRING" for i in range(n_columns))


def csv_columns(n_columns: int = DEFAULT_CSV_COLUMNS) -> list[str]:
    return [f"_c{i}" for i in range(n_columns)]


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as one row per line, empty lines included.

    A line feed, a carriage return plus line feed, or a lone carriage return
    ends a line; the terminator is not part of ``value``. Sub-folders are
    read too, without turning folder names into columns.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select("value")


def parse_csv(line: Column | str, n_columns: int = DEFAULT_CSV_COLUMNS) -> Column:
    """Parse one CSV line into a struct of ``n_columns`` nullable strings.

    An empty unquoted field and a missing trailing field are null; extra
    fields are ignored; nothing is trimmed or converted.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, csv_schema(n_columns), CSV_OPTIONS)


def csv_records(lines: DataFrame, column: str = "value", n_columns: int = DEFAULT_CSV_COLUMNS,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn a DataFrame of lines into positional CSV records.

    A trailing carriage return is removed and empty lines give no record.
    ``keep`` names columns of ``lines`` carried along (a line id, a file name).
    """
    line = strip_trailing_cr(column)
    return (
        lines.select(*keep, line.alias("_line"))
        .where(F.col("_line") != "")
        .select(*keep, parse_csv("_line", n_columns).alias("_rec"))
        .select(*keep, *[F.col(f"_rec.{c}").alias(c) for c in csv_columns(n_columns)])
    )


def csv_scan(spark: SparkSession, path: str, n_columns: int = DEFAULT_CSV_COLUMNS) -> DataFrame:
    """Read a folder of headerless CSV files as positional string columns.

    One row per non-empty line, header lines included.
    """
    return csv_records(text_scan(spark, path), n_columns=n_columns)
