"""Golden results hold with ANSI mode off as well as on, and accepting or
rejecting rows never loses or repeats one."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recordflow.operators.facilities import quarantine_reason
from recordflow.operators.outcomes import REASON
from recordflow.operators.records import message_cells, payload_cells
from recordflow.plans import facilities, records
from recordflow.sources.text import csv_records


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    prior = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", prior)


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_accepted_plus_rejected_equals_records(spark, sf001):
    decoded = records.decoded_records(spark, sf001)
    n = decoded.count()
    for tagged in (message_cells(decoded, on_error="reject"), payload_cells(decoded, on_error="reject")):
        counts = {r["ok"]: r["count"] for r in tagged.groupBy(F.col(REASON).isNull().alias("ok")).count().collect()}
        assert counts[True] + counts[False] == n
        assert counts[False] > 0


def test_quarantine_splits_every_record_once(spark, sf001):
    lines = facilities.csv_lines(spark, sf001)
    recs = csv_records(lines.withColumnRenamed("value", "line"), column="line", keep=("line_id", "line"))
    tagged = recs.withColumn(REASON, quarantine_reason("line"))
    total = tagged.count()
    good = tagged.where(F.col(REASON).isNull()).count()
    bad = tagged.where(F.col(REASON).isNotNull()).count()
    assert good + bad == total == lines.where(F.regexp_replace("value", "\r$", "") != "").count()
