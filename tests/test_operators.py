"""Golden cases and properties of the DataFrame operators, on small tables
the tests build, odd rows included."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recordflow.operators import facilities as fac
from recordflow.operators.cells import current_cells, merge_cells, retain_versions, top_versions
from recordflow.operators.changes import change_counts, change_report
from recordflow.operators.sequence import sequence_keys
from recordflow.plans.facilities import count_agencies, extract_titles, regional_totals_from_files
from recordflow.sources.text import csv_scan, text_scan

FACILITY_CSV = """agency,x,address,x,units,x,x,x,x,x,x,x,x,code
A,x,경상남도 창원시,x,2,x,x,x,x,x,x,x,x,535001
A,x,경상남도 진주시,x,3.7,x,x,x,x,x,x,x,x,600000
A,x,경상남도 진주시,x,100,x,x,x,x,x,x,x,x,535000
A,x,경상남도 진주시,x,100,x,x,x,x,x,x,x,x,535000.5
B,x,서울특별시 중구,x,100,x,x,x,x,x,x,x,x,600000
C,x,경상남도 김해시,x,n/a,x,x,x,x,x,x,x,x,600000
"D, Inc",x,경상남도 양산시,x,4,x,x,x,x,x,x,x,x,600000
,x,경상남도 거제시,x,1,x,x,x,x,x,x,x,x,600000
E,x,경상남도 통영시,x,100,x,x,x,x,x,x,x,x,2019-05-01
F,x,경상남도 밀양시
"""


def _write(folder: str, name: str, text: str, newline: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))


def test_regional_totals_through_csv_files(spark, scratch):
    _write(scratch, "export1.csv", FACILITY_CSV)
    got = {(r["agency"], r["total"]) for r in regional_totals_from_files(spark, scratch).collect()}
    assert got == {("A", 5), ("C", None), ("D, Inc", 4), (None, 1)}


def test_csv_scan_keeps_header_and_blank_lines_and_strips_cr(spark, scratch):
    _write(scratch, "crlf.csv", 'h0,h1\n"q ""x""",2\n\n \n', newline="\r\n")
    rows = csv_scan(spark, scratch).collect()
    firsts = sorted((r["_c0"] or "<null>") for r in rows)
    assert firsts == sorted(["h0", 'q "x"', " "])
    assert all(r["_c1"] is None or not r["_c1"].endswith("\r") for r in rows)


def test_text_scan_keeps_empty_lines(spark, scratch):
    _write(scratch, "a.txt", "x\n\ny\n")
    _write(os.path.join(scratch, "sub"), "b.txt", "z")
    assert sorted(r["value"] for r in text_scan(spark, scratch).collect()) == ["", "x", "y", "z"]


def test_titles_through_files(spark, scratch):
    _write(scratch, "t.csv", "City Hall,1\n,2\n\tx,3\nPARK\n")
    got = sorted(r["title"] for r in extract_titles(spark, scratch).collect())
    assert got == ["\tx", "city hall", "park"]


def test_agency_count_golden_and_tab_only_rejected(spark, scratch):
    folder = os.path.join(scratch, "in")
    _write(folder, "a.tsv", "A\t1\nA\t2\na\t3\n\t4\n\nB,5\n\t\t\n")
    rejects = os.path.join(scratch, "rejects")
    got = {(r["key"], r["n"]) for r in count_agencies(spark, folder, rejects).collect()}
    assert got == {("A", 2), ("a", 1), ("", 2), ("B,5", 1)}
    bad = spark.read.parquet(rejects).where(F.col("outcome") == "rejected").collect()
    assert [r["reason"] for r in bad] == ["tab_only"]


def test_agency_counts_add_up_to_accepted_lines(spark):
    lines = spark.createDataFrame(
        [(f"agency{i % 7}\t{i}" if i % 11 else "\t\t",) for i in range(500)], "value STRING"
    )
    pairs = fac.key_ones(lines)
    good = pairs.where(F.col("reason").isNull())
    total = fac.count_by_key(good).agg(F.sum("n")).collect()[0][0]
    assert total == good.count() == 500 - len([i for i in range(500) if i % 11 == 0])


def test_count_by_key_merges_partial_counts(spark):
    parts = spark.createDataFrame([("a", 2), ("a", 3), ("b", None), ("b", 1), (None, 4)], "key STRING, n INT")
    got = {(r["key"], r["n"]) for r in fac.count_by_key(parts).collect()}
    assert got == {("a", 5), ("b", 1), (None, 4)}


def test_sequence_keys_dense_unique_and_partition_independent(spark):
    rows = []
    for topic, parts in (("a", 3), ("b", 2)):
        for p in range(parts):
            for off in range(0, 300, 1 + p):
                rows.append((topic, p, off))
    rows.append(("a", 0, 0))  # a repeated delivery of the same position
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT")
    want = sorted(rows)
    results = []
    for n_parts in (1, 7):
        out = sequence_keys(df.repartition(n_parts), ["topic", "partition"], "offset", bucket_size=16)
        got = sorted((r["seq"], r["topic"], r["partition"], r["offset"]) for r in out.collect())
        assert [g[0] for g in got] == list(range(1, len(rows) + 1))
        assert [g[1:] for g in got] == want
        results.append(got)
    assert results[0] == results[1]


def test_sequence_keys_start_offset(spark):
    df = spark.createDataFrame([("t", 0, i) for i in (5, 1, 3)], "topic STRING, partition INT, offset BIGINT")
    got = sorted((r["offset"], r["seq"]) for r in sequence_keys(df, ["topic", "partition"], "offset", 100).collect())
    assert got == [(1, 101), (3, 102), (5, 103)]


CELLS = [
    ("r1", "f", "q", 1, "old"),
    ("r1", "f", "q", 3, "new"),
    ("r1", "f", "q", 3, "new"),
    ("r1", "f", "q", 2, "mid"),
    ("r2", "f", "q", 5, "a"),
    ("r2", "f", "q", 5, "b"),
    ("r3", "legacy", "q", 1, "x"),
]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"


def test_current_cells_latest_version_wins(spark):
    cells = spark.createDataFrame(CELLS, CELL_SCHEMA)
    got = {(r["row_key"], r["version"], r["cell_value"]) for r in current_cells(cells).collect()}
    assert got == {("r1", 3, "new"), ("r2", 5, "b"), ("r3", 1, "x")}


def test_retain_versions_keeps_family_limit_and_drops_undeclared(spark):
    cells = spark.createDataFrame(CELLS, CELL_SCHEMA)
    families = spark.createDataFrame(
        [("t", "f", 2), ("t", "f", 2), ("other", "legacy", 9)], "table_name STRING, family STRING, max_versions INT"
    ).withColumn("declared_at", F.current_timestamp())
    got = sorted((r["row_key"], r["version"], r["cell_value"], r["rank"])
                 for r in retain_versions(cells, families, "t").collect())
    assert got == [("r1", 2, "mid", 2), ("r1", 3, "new", 1), ("r2", 5, "b", 1)]


def test_top_versions_salted_equals_plain_ranking(spark):
    rows = [("hot", "f", "q", v, 3) for v in range(2000)] + [("cold", "f", "q", v, 3) for v in range(2)]
    df = spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, version BIGINT, max_versions INT")
    got = sorted((r["row_key"], r["version"], r["rank"]) for r in top_versions(df).collect())
    assert got == [("cold", 0, 2), ("cold", 1, 1), ("hot", 1997, 3), ("hot", 1998, 2), ("hot", 1999, 1)]


def test_merge_cells_incoming_wins_ties(spark):
    stored = spark.createDataFrame([("r1", "f", "q", 5, "s"), ("r2", "f", "q", 9, "keep")], CELL_SCHEMA)
    incoming = spark.createDataFrame(
        [("r1", "f", "q", 5, "i1", 0, 10), ("r1", "f", "q", 5, "i2", 0, 11), ("r2", "f", "q", 8, "late", 1, 1)],
        "row_key STRING, family STRING, qualifier STRING, version BIGINT, cell_value STRING, "
        "src_partition INT, src_offset BIGINT",
    )
    got = {(r["row_key"], r["cell_value"], r["source"]) for r in merge_cells(stored, incoming).collect()}
    assert got == {("r1", "i2", "incoming"), ("r2", "keep", "stored")}


LISTING_SCHEMA = "snapshot_id INT, taken_at TIMESTAMP, path STRING, length BIGINT, mtime BIGINT"


def _listings(spark):
    import datetime as dt

    t1, t2, t3 = (dt.datetime(2026, 3, d) for d in (3, 5, 8))
    rows = [
        (1, t1, "/in/same", 10, 100), (2, t2, "/in/same", 10, 100),
        (1, t1, "/in/grow", 10, 100), (2, t2, "/in/grow", 15, 101),
        (1, t1, "/in/shrink", 10, 100), (2, t2, "/in/shrink", 9, 101),
        (1, t1, "/in/touch", 10, 100), (2, t2, "/in/touch", 10, 99),
        (1, t1, "/in/gone", 10, 100),
        (2, t2, "/in/new", 7, 100), (2, t2, "/in/new", 7, 100),
        (3, t3, "/in/new", 7, 100), (3, t3, "/in/same", 10, 100),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_change_report_all_five_types(spark):
    got = sorted((r["from_snapshot"], r["path"], r["event_type"]) for r in change_report(_listings(spark)).collect())
    assert got == [
        (1, "/in/gone", "UNLINK"), (1, "/in/grow", "APPEND"), (1, "/in/new", "CREATE"),
        (1, "/in/shrink", "TRUNCATE"), (1, "/in/touch", "METADATA"),
        (2, "/in/grow", "UNLINK"), (2, "/in/shrink", "UNLINK"), (2, "/in/touch", "UNLINK"),
    ]


def test_change_counts_bytes(spark):
    counts = {(r["from_snapshot"], r["event_type"]): (r["n_files"], r["bytes_delta"])
              for r in change_counts(change_report(_listings(spark))).collect()}
    assert counts[(1, "APPEND")] == (1, 5)
    assert counts[(1, "UNLINK")] == (1, -10)
    assert counts[(2, "UNLINK")] == (3, -34)


def test_late_records_equal_a_whole_partition_window(spark):
    import datetime as dt

    from pyspark.sql import Window

    from recordflow.operators.delivery import late_records, lateness_profile

    base = dt.datetime(2026, 3, 2)
    rows = []
    for p in range(2):
        for off in range(0, 200):
            jitter = -3600 * (off % 17 == 0) * (1 + off % 5)  # some records run behind
            rows.append(("t", p, off, base + dt.timedelta(seconds=10 * off + jitter)))
    rows.append(("t", 0, 5, rows[5][3]))  # a redelivered copy
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = late_records(df, bucket_size=8)
    w = Window.partitionBy("topic", "partition").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prior_max_ts", F.max("timestamp").over(w))
    key = ["topic", "partition", "offset", "timestamp", "prior_max_ts"]
    assert sorted(tuple(r) for r in got.select(*key).collect()) == sorted(tuple(r) for r in want.select(*key).collect())
    profile = {r["partition"]: (r["n_rows"], r["n_late"]) for r in lateness_profile(got).collect()}
    assert profile[1][0] == 200 and profile[1][1] > 0


def test_retry_report_counts_redeliveries_and_retries(spark):
    from recordflow.operators.delivery import retry_report

    rows = [
        ("t", "k1", "a", 0, 1), ("t", "k1", "a", 0, 1),   # one position delivered twice
        ("t", "k1", "a", 0, 7),                           # the same payload sent again later
        ("t", "k1", "b", 1, 2),
        ("t", None, None, 2, 3), ("t", None, None, 2, 4),
    ]
    df = spark.createDataFrame(rows, "topic STRING, key STRING, value STRING, src_partition INT, src_offset BIGINT")
    got = {r["key"]: (r["n_rows"], r["n_positions"], r["n_redelivered"], r["n_repeated"])
           for r in retry_report(df).collect()}
    assert got == {"k1": (4, 3, 1, 1), None: (2, 2, 0, 1)}


def test_four_byte_row_keys_fail_past_int_max_and_wide_keys_do_not(spark):
    import pytest

    from recordflow.operators.sequence import checked_row_key

    df = spark.createDataFrame([(2147483647,), (2147483648,)], "seq BIGINT")
    wide = [bytes(r["k"]).hex() for r in df.select(checked_row_key("seq", 8).alias("k")).collect()]
    assert wide == ["000000007fffffff", "0000000080000000"]
    ok = df.where("seq <= 2147483647").select(checked_row_key("seq", 4).alias("k")).collect()
    assert bytes(ok[0]["k"]).hex() == "7fffffff"
    with pytest.raises(Exception, match="exceeds 4-byte row keys"):
        df.select(checked_row_key("seq", 4).alias("k")).collect()


def test_name_variants_ignore_case_and_java_white_space(spark):
    keys = spark.createDataFrame(
        [("City Hall",), (" city hall\t",), ("City Hall",), ("Park",), ("　",), ("",), (None,), ("A ",)],
        "key STRING",
    )
    got = {tuple(r) for r in fac.name_variants(keys).collect()}
    assert got == {("city hall", 3, 2, " city hall\t", "City Hall"), ("", 2, 2, "", "　")}


def test_sequence_keys_keep_null_keys_and_sort_them_first(spark):
    from pyspark.sql import Window

    rows = [("b", 1, 5), (None, 0, 3), ("a", None, 7), ("a", 0, None), ("a", 0, 2), (None, None, None),
            ("a", 0, 40), ("b", 1, 9)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT")
    got = sorted((r["seq"], r["topic"], r["partition"], r["offset"])
                 for r in sequence_keys(df, ["topic", "partition"], "offset", bucket_size=4).collect())
    w = Window.orderBy("topic", "partition", "offset")
    want = sorted((r["seq"], r["topic"], r["partition"], r["offset"])
                  for r in df.withColumn("seq", F.row_number().over(w)).collect())
    assert got == want
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))


def test_quarantine_reasons_golden(spark):
    from recordflow.sources.text import csv_records

    tail = ",x,x,x,x,x,x,x,x"
    lines = [
        ("A,x,경상남도,x,3" + tail + ",600000", None),
        ("A,x,경상남도,x,3", "too_few_fields"),
        ("　,x,경상남도,x,3" + tail + ",600000", "blank_agency"),
        (",x,경상남도,x,3" + tail + ",600000", "blank_agency"),
        ("A,x,경상남도,x,-1" + tail + ",600000", "bad_count"),
        ("A,x,경상남도,x,n/a" + tail + ",600000", "bad_count"),
        ("관리기관명,도로명주소,지번주소,설치목적,카메라대수" + tail + ",제공기관코드", "bad_count"),
        ("A,x,경상남도,x,3" + tail + ",2019-05-01", "bad_code"),
        ('"A, B",x,경상남도,x,"1,000"' + tail + ",600000", "bad_count"),
        ('"A, B",x,경상남도,x,4' + tail + ",600000", None),
    ]
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(lines)], "line_id BIGINT, line STRING")
    recs = csv_records(df, column="line", keep=("line_id", "line"))
    got = [r["reason"] for r in recs.select("line_id", fac.quarantine_reason("line").alias("reason"))
           .orderBy("line_id").collect()]
    assert got == [want for _, want in lines]
