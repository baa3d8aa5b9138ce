"""Physical plans: no Python evaluation, few shuffles, filters pushed into scans."""

from __future__ import annotations

import os

import pytest

from recordflow.plans import cells, facilities, files, records

FACILITY_LINES = ["A,x,경상남도 창원시,x,2,x,x,x,x,x,x,x,x,535001", "B\t1\t2", "C,x"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan as it ran (small test tables only: the rows are collected)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def exchanges(text: str) -> int:
    return text.count("Exchange hashpartitioning") + text.count("Exchange SinglePartition")


@pytest.fixture(scope="module")
def export_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    (folder / "a.csv").write_text("\n".join(FACILITY_LINES) + "\n", encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_title_extract_has_no_shuffle(spark, export_folder):
    text = plan(facilities.extract_titles(spark, export_folder))
    assert "Exchange" not in text
    assert "Python" not in text


def test_agency_count_and_regional_totals_shuffle_once(spark, export_folder, scratch):
    for df in (
        facilities.count_agencies(spark, export_folder, os.path.join(scratch, "rejects")),
        facilities.regional_totals_from_files(spark, export_folder),
    ):
        text = plan(df)
        assert exchanges(text) == 1, text
        assert "partial_sum" in text


@pytest.mark.parametrize("job", [
    records.record_decode, records.message_render, records.cell_bytes, records.sequence_keys,
    records.key_message_counts, records.payload_field_profile, records.undeclared_family_cells,
    cells.cell_upsert, cells.cell_version_retention, facilities.group_sum,
    facilities.regional_totals_by_province, facilities.title_counts, files.file_change_report,
])
def test_no_python_evaluation(spark, tables, job):
    text = plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_topic_filter_reaches_the_scan(spark, tables):
    text = plan(records.undeclared_family_cells(spark, tables))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle-telemetry)]" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_file_changes_shuffle_listings_once(spark, tables):
    text = final_plan(files.file_change_report(spark, tables))
    big = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line and "path" in line]
    assert len(big) == 1, text


def test_sequence_keys_shuffles_the_rows_once(spark, tables):
    text = plan(records.sequence_keys(spark, tables))
    row_shuffles = [line for line in text.splitlines()
                    if "Exchange hashpartitioning(" in line and "_k2#" in line]
    # One shuffle of the rows for the numbering and one of the per-task bucket
    # counts, both on the bucket keys (``_k2`` is the bucket after two lead columns).
    assert len(row_shuffles) == 2, text
