"""Stream scenarios of the cell ingest, on small topic records the tests
write as Parquet files in the streaming connector's row shape.

The records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recordflow.sources.topics import TOPIC_SCHEMA
from recordflow.streaming.cell_table import create_cell_table, open_cell_table
from recordflow.streaming.compaction import compact_cells
from recordflow.streaming.ingest import CellBatchWriter, IngestOptions, start_cell_ingest
from recordflow.streaming.readings import HourlyPartWriter, hourly_readings, hourly_readings_stream
from recordflow.streaming.runs import await_bounded

ONCE = {"availableNow": True}


def _stage(spark, folder, rows, name):
    """Append records (key, payload, topic, partition, offset) to the watched
    ``folder``, and keep a copy of this wave alone under ``folder``-``name``."""
    t0 = dt.datetime(2026, 3, 2)
    full = [
        (None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
         topic, part, off, t0 + dt.timedelta(seconds=off), 0)
        for k, v, topic, part, off in rows
    ]
    df = spark.createDataFrame(full, TOPIC_SCHEMA).coalesce(1)
    df.write.mode("append").parquet(folder)
    df.write.mode("overwrite").parquet(f"{folder}-{name}")


def _wave(first_offset, n, payload="r{i},driverInfo,speed,{i}"):
    return [
        (f"veh-{i % 3}", payload.format(i=i), "vehicle-telemetry", i % 2, i)
        for i in range(first_offset, first_offset + n)
    ]


def _ingest(spark, src, table, ck, rejects, layout="message", on_error="reject"):
    q = start_cell_ingest(
        spark, ["vehicle-telemetry"], table, ck, layout=layout, source_path=src, trigger=ONCE,
        on_error=on_error, rejects_path=rejects if on_error == "reject" else None, preview_rows=2,
    )
    await_bounded(q)


def _cells(spark, table):
    return sorted(
        (bytes(r["row_key"]).hex(), r["version"], bytes(r["value"]).decode(), r["batch_id"])
        for r in table.read(spark).collect()
    )


@pytest.fixture()
def paths(scratch):
    return {k: os.path.join(scratch, k) for k in ("src", "table", "ck", "rejects")}


def test_first_run_creates_table_and_stores_first_batch(spark, paths):
    _stage(spark, paths["src"], _wave(0, 5) + [("k", None, "vehicle-telemetry", 0, 99)], "w1")
    table = create_cell_table(spark, "first_run_cells", paths["table"], {"driverInfo": 1})
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    got = _cells(spark, table)
    assert [g[1] for g in got] == [1, 2, 3, 4, 5]
    assert [g[0] for g in got] == ["00000001", "00000002", "00000003", "00000004", "00000005"]
    assert {g[2] for g in got} == {"speed"}
    rejects = spark.read.parquet(paths["rejects"]).collect()
    assert [(r["src_offset"], r["reason"]) for r in rejects] == [(99, "null_payload")]


def test_restart_in_new_session_continues_keys(spark, paths):
    table = create_cell_table(spark, "restart_cells", paths["table"], {"driverInfo": 1})
    _stage(spark, paths["src"], _wave(0, 4), "w1")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    fresh = spark.newSession()
    reopened = open_cell_table(fresh, "restart_cells", paths["table"])
    _stage(fresh, paths["src"], _wave(4, 3), "w2")
    _ingest(fresh, paths["src"], reopened, paths["ck"], paths["rejects"])
    got = _cells(fresh, reopened)
    assert [g[1] for g in got] == list(range(1, 8))
    assert len({g[3] for g in got}) == 2


def test_replayed_batch_leaves_table_unchanged(spark, paths):
    table = create_cell_table(spark, "replay_cells", paths["table"], {"driverInfo": 1})
    _stage(spark, paths["src"], _wave(0, 4), "w1")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    _stage(spark, paths["src"], _wave(4, 3), "w2")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    before = _cells(spark, table)
    last_batch = max(g[3] for g in before)
    batch = spark.read.schema(TOPIC_SCHEMA).parquet(f"{paths['src']}-w2")
    options = IngestOptions("message", 4, "reject", paths["rejects"], 2, False)
    CellBatchWriter(table, options)(batch, last_batch)
    assert _cells(spark, table) == before


def test_empty_batch_between_leaves_no_gap(spark, paths):
    table = create_cell_table(spark, "gap_cells", paths["table"], {"driverInfo": 1})
    options = IngestOptions("message", 4, "reject", paths["rejects"], 2, False)
    writer = CellBatchWriter(table, options)
    _stage(spark, paths["src"], _wave(0, 3), "w1")
    _stage(spark, paths["src"], _wave(3, 2), "w3")

    def read(name):
        return spark.read.schema(TOPIC_SCHEMA).parquet(f"{paths['src']}-{name}")

    writer(read("w1"), 0)
    writer(read("w1").where(F.lit(False)), 1)
    writer(read("w3"), 2)
    assert [g[1] for g in _cells(spark, table)] == [1, 2, 3, 4, 5]


def test_new_checkpoint_on_non_empty_table_is_refused(spark, paths, scratch):
    table = create_cell_table(spark, "owned_cells", paths["table"], {"driverInfo": 1})
    _stage(spark, paths["src"], _wave(0, 2), "w1")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    with pytest.raises(RuntimeError, match="refusing checkpoint"):
        _ingest(spark, paths["src"], table, os.path.join(scratch, "other_ck"), paths["rejects"])


def test_fail_mode_stops_before_commit(spark, paths):
    table = create_cell_table(spark, "strict_cells", paths["table"], {"driverInfo": 1})
    _stage(spark, paths["src"], _wave(0, 2) + [("k", ",,,", "vehicle-telemetry", 0, 50)], "w1")
    with pytest.raises(Exception, match="no_fields"):
        _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"], on_error="fail")
    assert table.is_empty(spark)
    assert not os.path.isdir(os.path.join(paths["ck"], "commits")) or not os.listdir(os.path.join(paths["ck"], "commits"))


def test_payload_layout_rejects_undeclared_family(spark, paths):
    table = create_cell_table(spark, "payload_cells_t", paths["table"], {"driverInfo": 3, "location": 1})
    rows = [("k", "veh-1,driverInfo,rpm,900", "vehicle-telemetry", 0, 0),
            ("k", "veh-1,diag,code,7", "vehicle-telemetry", 0, 1),
            ("k", "veh-2,location,lat,37.5", "vehicle-telemetry", 1, 0)]
    _stage(spark, paths["src"], rows, "w1")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"], layout="payload")
    got = sorted((bytes(r["row_key"]).decode(), r["family"], r["version"]) for r in table.read(spark).collect())
    assert got == [("veh-1", "driverInfo", 1), ("veh-2", "location", 2)]
    assert [r["reason"] for r in spark.read.parquet(paths["rejects"]).collect()] == ["undeclared_family"]


def test_create_twice_keeps_families(spark, scratch):
    loc = os.path.join(scratch, "t")
    create_cell_table(spark, "twice_cells", loc, {"driverInfo": 1})
    again = create_cell_table(spark, "twice_cells", loc, {"other": 5})
    assert again.families == {"driverInfo": 1}


def test_compaction_keeps_cells_and_the_ingest_going(spark, paths):
    table = create_cell_table(spark, "folded_cells", paths["table"], {"driverInfo": 1})
    assert compact_cells(spark, table) == 0
    for wave in range(3):
        _stage(spark, paths["src"], _wave(4 * wave, 4), f"w{wave}")
        _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    before, files = _cells(spark, table), len(table.read(spark).inputFiles())
    # What an interrupted compaction leaves: cells without a note.
    table.read(spark).write.parquet(f"{table.folded_path}/cells-unfinished")
    assert _cells(spark, table) == before
    assert compact_cells(spark, table) == 12
    assert compact_cells(spark, table) == 0
    assert _cells(spark, table) == before
    assert len(table.read(spark).inputFiles()) < files

    def by_name(session):
        return sorted((r["version"], bytes(r["value"])) for r in session.table("folded_cells").collect())

    everything = by_name(spark)
    assert [version for version, _ in everything] == list(range(1, 13))
    assert len(spark.table("folded_cells").inputFiles()) < files
    fresh = spark.newSession()
    open_cell_table(fresh, "folded_cells", paths["table"])
    assert by_name(fresh) == everything and len(fresh.table("folded_cells").inputFiles()) < files
    assert os.path.isdir(os.path.join(paths["table"], "batch_id=0"))  # left for running readers
    options = IngestOptions("message", 4, "reject", paths["rejects"], 2, False)
    CellBatchWriter(table, options)(spark.read.schema(TOPIC_SCHEMA).parquet(f"{paths['src']}-w2"), before[-1][3])
    assert _cells(spark, table) == before
    _stage(spark, paths["src"], _wave(12, 2), "w3")
    _ingest(spark, paths["src"], table, paths["ck"], paths["rejects"])
    after = _cells(spark, open_cell_table(spark.newSession(), "folded_cells", paths["table"]))
    assert [cell[1] for cell in after] == list(range(1, 15))
    compact_cells(spark, table)
    assert _cells(spark, table) == after
    assert len(by_name(spark)) == 14


def test_hourly_readings_count_late_records_and_survive_replays(spark, paths):
    rows = [("k", f"veh-1,driverInfo,speed,{value}", "vehicle-telemetry", 0, at)
            for at, value in ((10, "1.5"), (3700, "-2"), (20, "4"), (30, "fast"), (40, "1e3"))]
    rows += [("k", "veh-1,location,lat,37", "vehicle-telemetry", 0, 50), ("k", None, "vehicle-telemetry", 0, 60)]
    for name, wave in (("first", rows[:2]), ("late", rows[2:])):
        _stage(spark, paths["src"], wave, name)
        await_bounded(hourly_readings_stream(spark, ["vehicle-telemetry"], paths["src"], paths["table"], paths["ck"], ONCE))
    for _ in range(2):
        got = sorted(tuple(r)[3:] for r in hourly_readings(spark, paths["table"]).collect())
        assert got == [(1, -2.0, -2.0, -2.0), (2, 1.5, 4.0, 2.75)]
        HourlyPartWriter(paths["table"], "driverInfo")(spark.read.schema(TOPIC_SCHEMA).parquet(f"{paths['src']}-late"), 1)


def test_listing_event_stream_logs_changes_and_replays_safely(spark, scratch):
    from test_operators import _listings

    from recordflow.operators.changes import change_report
    from recordflow.streaming.file_events import ListingEventWriter, listing_event_stream, logged_events

    listings = _listings(spark)
    folder, ck = os.path.join(scratch, "listings"), os.path.join(scratch, "ck")
    events, state = os.path.join(scratch, "events"), os.path.join(scratch, "state")
    for snapshot in (1, 2, 3):
        listings.where(F.col("snapshot_id") == snapshot).coalesce(1).write.mode("append").parquet(folder)
        await_bounded(listing_event_stream(spark, folder, events, state, ck, ONCE))
        if snapshot == 2:  # a file that can't be read shows that the oldest listing isn't any more
            with open(os.path.join(state, "snapshot_id=1", "batch_id=0", "broken.parquet"), "w") as file:
                file.write("made up for the test")

    def rows(df):
        return sorted(tuple(r) for r in df.select(
            "from_snapshot", "to_snapshot", "path", "event_type", "old_length", "new_length").collect())

    want = rows(change_report(listings))
    assert rows(logged_events(spark, events)) == want
    ListingEventWriter(events, state)(listings.where(F.col("snapshot_id") == 3), 2)
    assert rows(logged_events(spark, events)) == want


def test_listing_in_several_files_gives_the_events_of_the_whole(spark, scratch):
    from test_operators import _listings

    from recordflow.operators.changes import change_report
    from recordflow.streaming.file_events import listing_event_stream, logged_events

    listings = _listings(spark)
    folder, ck = os.path.join(scratch, "parts"), os.path.join(scratch, "parts_ck")
    events, state = os.path.join(scratch, "parts_events"), os.path.join(scratch, "parts_state")
    for snapshot in sorted(r[0] for r in listings.select("snapshot_id").distinct().collect()):
        for part in (0, 1):
            half = listings.where((F.col("snapshot_id") == snapshot) & (F.crc32("path") % 2 == part))
            half.coalesce(1).write.mode("append").parquet(folder)
            await_bounded(listing_event_stream(spark, folder, events, state, ck, ONCE, max_files_per_trigger=1))
    got = sorted(map(tuple, logged_events(spark, events).collect()), key=str)
    assert got == sorted(map(tuple, change_report(listings).collect()), key=str)
