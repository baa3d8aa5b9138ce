"""Topic subscriptions: broker options and the file-backed stream."""

from __future__ import annotations

import os

import pytest

from recordflow.sources.topics import TOPIC_COLUMNS, kafka_options, topic_stream
from recordflow.streaming.runs import append_to_folder, await_bounded


def test_kafka_options_default_to_latest_and_subscribe_by_name():
    opts = kafka_options("broker-1:9092,broker-2:9092", ["vehicle-telemetry", "vehicle-alerts"])
    assert opts["subscribe"] == "vehicle-telemetry,vehicle-alerts"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert not any("deserializer" in k or "auto.commit" in k for k in opts)


def test_kafka_options_earliest_and_rate_limit():
    opts = kafka_options("b:9092", ["t"], starting_offsets="earliest", max_offsets_per_trigger=50_000)
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "50000"


def test_kafka_options_need_a_topic():
    with pytest.raises(ValueError):
        kafka_options("b:9092", [])


def test_file_topic_stream_keeps_subscribed_topics_and_all_columns(spark, scratch):
    from test_streams import _stage

    src, out, ck = (os.path.join(scratch, k) for k in ("src", "out", "ck"))
    rows = [("k", "r,f,q,1", "a", 0, 0), ("k", "r,f,q,1", "a", 0, 0), ("k", None, "b", 1, 0), (None, "x", "c", 0, 1)]
    _stage(spark, src, rows, "w1")
    stream = topic_stream(spark, ["a", "b"], path=src)
    assert stream.isStreaming and stream.columns == TOPIC_COLUMNS
    await_bounded(append_to_folder(stream, out, ck, {"availableNow": True}))
    got = sorted((r["topic"], r["offset"]) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0), ("a", 0), ("b", 0)]


def test_preview_shows_at_most_ten_records_per_batch(spark, scratch, capsys):
    from recordflow.streaming.runs import PreviewWriter, preview_stats

    stats = os.path.join(scratch, "stats")
    small = spark.range(3).toDF("offset")
    large = spark.range(25).toDF("offset")
    PreviewWriter(stats, 1)(small, 0)
    PreviewWriter(stats, 2)(large, 1)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Row(")]
    assert len(printed) == 13
    got = sorted(tuple(r) for r in preview_stats(spark, stats).collect())
    assert got == [(1, 3, 3), (2, 25, 10)]
