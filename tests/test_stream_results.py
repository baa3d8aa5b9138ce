"""Results that streams keep up to date: merged parts, trips, quantiles and replays.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from recordflow.sources.replay import replay_options, replay_stream, start_offsets
from recordflow.sources.topics import TOPIC_SCHEMA
from recordflow.streaming.quantiles import SketchWriter, reading_quantiles
from recordflow.streaming.retries import RetryFilter, drop_retries, retry_free_records
from recordflow.streaming.runs import append_to_folder, await_bounded
from recordflow.streaming.trips import TripWriter, vehicle_trips

ONCE = {"availableNow": True}
START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """Rows of (partition, offset, minutes after START, payload) as topic records."""
    return spark.createDataFrame(
        [(b"k", value if value is None else value.encode(), "t", part, offset, START + dt.timedelta(minutes=at), 0)
         for part, offset, at, value in rows], TOPIC_SCHEMA,
    )


def total(parts):
    return parts.groupBy("key").agg(F.sum("n").alias("n"))


def plain_trips(rows):
    times = {}
    for _, _, at, value in rows:
        fields = (value or "").split(",")
        if len(fields) >= 4:
            times.setdefault(fields[0], []).append((at, float(fields[3]) if fields[3].isdigit() else None))
    out = set()
    for vehicle, found in times.items():
        found.sort(key=lambda f: f[0])
        trip = []
        for at, speed in [*found, (10**9, None)]:
            if trip and at - trip[-1][0] >= 30:
                speeds = [s for _, s in trip if s is not None]
                out.add((vehicle, trip[0][0], trip[-1][0], len(trip), max(speeds, default=None)))
                trip = []
            trip.append((at, speed))
    return out


def test_trips_dont_depend_on_arrival_order_or_batches(spark, scratch):
    pick = random.Random(2)
    rows = [(0, i, pick.randrange(0, 4000), f"v{pick.randrange(4)},driverInfo,speed,{pick.choice(['12', '130', 'x'])}")
            for i in range(300)]
    rows += [(0, 900, 5000, "w,driverInfo,speed,1"), (0, 901, 5030, "w,driverInfo,speed,2"),
             (0, 902, 5059, "w,driverInfo,speed,3"), (0, 903, 1, None), (0, 904, 1, "too,short")]
    for name, order in (("sorted", sorted(rows, key=lambda r: r[2])), ("mixed", pick.sample(rows, len(rows)))):
        path = os.path.join(scratch, name)
        for batch in range(3):
            part = records(spark, order[batch::3] if name == "mixed" else order[batch * 102:(batch + 1) * 102])
            for _ in range(2):
                TripWriter(path)(part, batch)
        got = {
            (r.row_key, (r.trip_start - r0) // dt.timedelta(minutes=1), (r.trip_end - r0) // dt.timedelta(minutes=1),
             r.n_records, r.max_speed)
            for r0 in [dt.datetime(2026, 3, 5)] for r in vehicle_trips(spark, path).collect()
        }
        assert got == plain_trips(rows)


def test_a_late_record_joins_two_trips(spark, scratch):
    path = os.path.join(scratch, "trips")
    TripWriter(path)(records(spark, [(0, 1, 0, "v,f,q,1"), (0, 2, 40, "v,f,q,1")]), 0)
    assert vehicle_trips(spark, path).count() == 2
    TripWriter(path)(records(spark, [(0, 3, 20, "v,f,q,1")]), 1)
    assert [r.n_records for r in vehicle_trips(spark, path).collect()] == [3]


def test_quantiles_stay_within_their_bound(spark, scratch):
    pick, path = random.Random(5), os.path.join(scratch, "sketches")
    values = [round(pick.expovariate(0.01), 3) for _ in range(6000)]
    rows = [(0, i, i % 3 * 1440, f"v,driverInfo,speed,{value}") for i, value in enumerate(values)]
    rows += [(0, 7000, 0, "v,driverInfo,speed,fast"), (0, 7001, 0, "v,other,speed,9"), (0, 7002, 0, None)]
    for batch in range(4):
        for _ in range(2):
            SketchWriter(path, "driverInfo")(records(spark, rows[batch::4]), batch)
    got = reading_quantiles(spark, path).collect()
    assert len(got) == 3
    for row in got:
        own = values[(row.day - START.date()).days::3]
        assert row.n == len(own)
        for share, found in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert sum(v < found for v in own) <= (share + 0.01) * len(own)
            assert sum(v <= found for v in own) >= (share - 0.01) * len(own)


def test_replay_starts_per_partition_and_a_restart_ignores_the_time(spark, scratch):
    src, out, ck, starts = (os.path.join(scratch, name) for name in ("src", "out", "ck", "starts"))
    rows = [(0, 1, -5, "a"), (0, 2, 0, "b"), (0, 2, 0, "b"), (0, 3, -60, "late"), (1, 7, -1, "old"), (2, 4, 9, "c")]
    records(spark, rows[:3]).coalesce(1).write.mode("append").parquet(src)
    records(spark, rows[3:]).coalesce(1).write.mode("append").parquet(src)
    offsets = {r.partition: r.first_offset for r in start_offsets(records(spark, rows), START).collect()}
    assert offsets == {0: 2, 1: 8, 2: 4}

    def run(start):
        stream = replay_stream(spark, ["t"], start, starts, path=src, max_files_per_trigger=1)
        await_bounded(append_to_folder(stream, out, ck, ONCE))
        return sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect())

    assert run(START) == [(0, 2), (0, 2), (0, 3), (2, 4)]
    records(spark, [(0, 4, -90, "later"), (1, 8, -80, "new"), (3, 1, -70, "new partition")]).write.mode("append").parquet(src)
    assert run(START + dt.timedelta(days=9)) == [(0, 2), (0, 2), (0, 3), (0, 4), (1, 8), (2, 4), (3, 1)]


def test_broker_gets_group_and_start_time():
    options = replay_options(START + dt.timedelta(microseconds=1), "rescue", {"kafka.security.protocol": "SSL"})
    assert options["startingTimestamp"] == str(int(START.timestamp() * 1000) + 1)
    assert options["kafka.group.id"] == "rescue" and options["kafka.security.protocol"] == "SSL"
    with pytest.raises(ValueError):
        replay_options(dt.datetime(2026, 3, 5))


def plain_first_sent(rows, limit):
    kept = []
    for part, offset, at, value in sorted(set(rows), key=lambda r: r[:2]):
        if not any(p == part and v == value and abs(a - at) <= limit for p, _, a, v in kept):
            kept.append((part, offset, at, value))
    return sorted((part, offset) for part, offset, *_ in kept)


@pytest.mark.parametrize("batches", [1, 4])
def test_retries_are_dropped_whatever_the_batches(spark, scratch, batches):
    pick = random.Random(8)
    rows = [(i % 2, i // 2, pick.choice([i / 20, i / 20, i / 20 - 3000]) + pick.random() / 9, pick.choice(["a", "b", None]))
            for i in range(600)]
    rows += rows[100:110]
    rows.sort(key=lambda r: r[1])
    size = -(-len(rows) // batches)
    path = os.path.join(scratch, "kept")
    for batch in range(batches):
        for _ in range(2):
            RetryFilter(path)(records(spark, rows[batch * size:(batch + 1) * size]), batch)
    got = sorted((r.partition, r.offset) for r in retry_free_records(spark, path).collect())
    assert got == plain_first_sent(rows, 1 / 6)
    assert 0 < len(got) < len(set(rows))


def test_equal_records_are_not_decided_group_by_group(spark, capsys):
    """Records made up for the test: one long chain of equal ones, which goes on over several batches of rows."""
    rows = [(0, i, i / 20, "same") for i in range(40)] + [(1, i, i // 2 * 5.0, f"pair {i // 2}") for i in range(20)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        left = drop_retries(records(spark, rows), records(spark, []))
        got = sorted((r.partition, r.offset) for r in left.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == plain_first_sent(rows, 1 / 6)
    left.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out
