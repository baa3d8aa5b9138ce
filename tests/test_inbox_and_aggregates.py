"""Inbox watching and streaming aggregates, on small files the tests write.

The payload lines and exports are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from recordflow.streaming import aggregates as agg
from recordflow.streaming.runs import await_bounded, run_until_consumed

ONCE = {"availableNow": True}


def _put(folder: str, rel: str, body: str) -> None:
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)


def test_key_counts_survive_a_restart(spark, scratch):
    from test_streams import _stage

    src, out, ck = (os.path.join(scratch, k) for k in ("src", "out", "ck"))
    first = [("k1", "p", "t", 0, i) for i in range(3)] + [(None, "p", "t", 1, 0)]
    second = [("k1", "p", "t", 0, i) for i in range(3, 5)] + [("k2", "p", "t", 1, 1)]
    _stage(spark, src, first, "w1")
    await_bounded(agg.key_counts_stream(spark, ["t"], src, out, ck, ONCE))
    _stage(spark, src, second, "w2")
    await_bounded(agg.key_counts_stream(spark.newSession(), ["t"], src, out, ck, ONCE))
    got = {(r["key"], r["n"]) for r in agg.key_counts_result(spark, out).collect()}
    assert got == {("k1", 5), (None, 1), ("k2", 1)}


def test_streaming_agency_counts_divert_tab_only_lines(spark, scratch):
    folder, out, ck = (os.path.join(scratch, k) for k in ("watched", "out", "ck"))
    _put(folder, "a.tsv", "A\t1\nA\t2\n\t\t\n")
    q = agg.agency_counts_stream(spark, folder, out, ck, {"processingTime": "1 second"})
    q.processAllAvailable()
    _put(folder, "b.tsv", "A\t3\nB\t1\r\n")
    run_until_consumed(q)
    got = {(r["key"], r["n"]) for r in agg.agency_counts_result(spark, out).collect()}
    assert got == {("A", 3), ("B", 1)}
    rejects = spark.read.parquet(os.path.join(out, "rejects")).where(F.col("reason").isNotNull()).count()
    assert rejects == 1


def test_current_cells_unchanged_by_a_replayed_batch(spark, scratch):
    from test_streams import _stage

    from recordflow.sources.topics import TOPIC_SCHEMA

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows = [("k", "v1,driverInfo,rpm,900", "t", 0, 1), ("k", "v1,driverInfo,rpm,950", "t", 0, 2),
            ("k", "v1,diag,code,7", "t", 0, 3), ("k", "v2,driverInfo,rpm,10", "t", 1, 1)]
    _stage(spark, src, rows, "w1")
    batch = spark.read.schema(TOPIC_SCHEMA).parquet(f"{src}-w1")
    writer = agg.CellUpsertWriter(out, ["driverInfo"])
    writer(batch, 0)
    first = sorted(tuple(r) for r in agg.current_cells_result(spark, out).collect())
    writer(batch, 0)
    assert sorted(tuple(r) for r in agg.current_cells_result(spark, out).collect()) == first
    assert [(r[0], r[3]) for r in first] == [("v1", "950"), ("v2", "10")]


def test_running_regional_totals_equal_the_batch_totals(spark, scratch):
    import test_operators as ops

    from recordflow.plans.facilities import regional_totals_from_files

    folder, out, ck = (os.path.join(scratch, k) for k in ("watched", "out", "ck"))
    lines = ops.FACILITY_CSV.splitlines()
    _put(folder, "a.csv", "\n".join(lines[:5]) + "\n")
    q = agg.regional_totals_stream(spark, folder, out, ck, {"processingTime": "1 second"})
    q.processAllAvailable()
    _put(folder, "b.csv", "\n".join(lines[5:]) + "\n")
    run_until_consumed(q)
    got = {tuple(r) for r in agg.regional_totals_result(spark, out).collect()}
    want = {tuple(r) for r in regional_totals_from_files(spark, folder).collect()}
    assert got == want == {("A", 5), ("C", None), ("D, Inc", 4), (None, 1)}


def test_regional_totals_run_on_after_a_restart_without_a_state_store(spark, scratch):
    import test_operators as ops

    folder, out, ck = (os.path.join(scratch, k) for k in ("watched", "out", "ck"))
    for name in ("a.csv", "b.csv"):
        _put(folder, name, ops.FACILITY_CSV)
        await_bounded(agg.regional_totals_stream(spark, folder, out, ck, ONCE))
    want = {("A", 10), ("C", None), ("D, Inc", 8), (None, 2)}
    assert {tuple(r) for r in agg.regional_totals_result(spark, out).collect()} == want
    assert not os.path.exists(os.path.join(ck, "state"))
    again = spark.read.text(os.path.join(folder, "b.csv"))
    agg.RegionalTotalsWriter(out, agg.fac.DEFAULT_PROVINCE, agg.fac.DEFAULT_THRESHOLD)(again, 1)
    assert {tuple(r) for r in agg.regional_totals_result(spark, out).collect()} == want
