"""Inputs that once gave wrong results: odd quotes, capital sigma, reused names and checkpoints."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.functions.text import lowercase
from recordflow.operators.facilities import has_csv_fields
from recordflow.plans.cells import merge_into
from recordflow.sources.topics import kafka_options
from recordflow.streaming.cell_table import create_cell_table
from recordflow.streaming.published import open_published, publish


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,b,c", 3), ("", 1), (",,", 3), ('"a,b",c', 2), ('a"b,c"d,e', 3), ('x,"never,closed', 2),
        ('"' + "q," * 50_000 + '",b', 2), ('"say ""hi"", you",b,c', 3),
    ],
)
def test_fields_are_counted_as_the_csv_parser_finds_them(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(
        has_csv_fields("line", fields).alias("enough"), has_csv_fields("line", fields + 1).alias("more")
    ).first()
    assert (row.enough, row.more) == (True, False)


def test_capital_sigma_is_lowered_by_character(spark):
    assert spark.range(1).select(lowercase(F.lit("ΑΣ ΣΑΣ"))).first()[0] == "ασ σασ"


def test_a_cell_table_never_replaces_another_table(spark, scratch):
    spark.range(3).write.mode("overwrite").saveAsTable("taken_name")
    with pytest.raises(ValueError, match="another table"):
        create_cell_table(spark, "taken_name", os.path.join(scratch, "cells"), {"f": 1})
    assert spark.table("taken_name").count() == 3
    spark.sql("DROP TABLE taken_name")


def _checkpoint(scratch: str, name: str) -> str:
    path = os.path.join(scratch, name)
    os.makedirs(os.path.join(path, "offsets"))
    open(os.path.join(path, "offsets", "0"), "w").close()
    return path


def _cells(spark):
    return spark.sql("SELECT X'01' row_key, 'f' family, 'q' qualifier, X'02' value, 1L version")


def test_only_the_checkpoint_that_wrote_cells_may_go_on(spark, scratch):
    table = create_cell_table(spark, "claimed_cells", os.path.join(scratch, "claimed"), {"f": 1})
    first, second = _checkpoint(scratch, "first"), _checkpoint(scratch, "second")
    table.claim(spark, first)  # its first batch held rejects only
    table.claim(spark, second)
    table.overwrite_batch(spark, _cells(spark), 0)  # and stopped before noting the batch
    table.claim(spark, second)
    with pytest.raises(RuntimeError):
        table.claim(spark, first)


def test_merging_again_keeps_the_table_it_reads(spark, scratch):
    stored = spark.sql("SELECT 'r' row_key, 'f' family, 'q' qualifier, 1L version, 'old' value")
    incoming = spark.sql(
        "SELECT 'r' row_key, 'f' family, 'q' qualifier, 2L version, 'new' cell_value, 0 src_partition, 0L src_offset"
    )
    once = merge_into(stored, incoming, "merged_cells", scratch)
    again = merge_into(once.withColumnRenamed("cell_value", "value"), incoming, "merged_cells", scratch)
    assert [r.cell_value for r in once.collect()] == [r.cell_value for r in again.collect()] == ["new"]
    assert spark.table("merged_cells").count() == 1


def test_a_failed_version_leaves_the_published_one(spark, scratch):
    first = publish(spark.range(3), "published_numbers", scratch)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.sql("SELECT CAST(raise_error('made to fail') AS BIGINT) AS id"), "published_numbers", scratch)
    assert spark.table("published_numbers").count() == 3
    publish(first.where("id > 0"), "published_numbers", scratch)
    fresh = spark.newSession()
    assert open_published(fresh, "published_numbers", scratch).count() == fresh.table("published_numbers").count() == 2
    assert first.count() == 3  # planned before, so it keeps its files


def test_publishing_leaves_other_tables_alone(spark, scratch):
    spark.range(1).write.saveAsTable("own_numbers")
    with pytest.raises(ValueError):
        publish(spark.range(3), "own_numbers", scratch)
    assert spark.table("own_numbers").count() == 1


def test_further_broker_options_reach_the_subscription():
    options = kafka_options("broker:9092", ["t"], "earliest", 10, {"kafka.group.id": "readers"})
    assert (options["kafka.group.id"], options["startingOffsets"], options["maxOffsetsPerTrigger"]) == ("readers", "earliest", "10")
