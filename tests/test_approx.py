"""Approximate distinct counts stay within 5% of the exact count."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recordflow.plans import facilities, records


def test_distinct_keys_approx_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = {r["topic"]: r["n_keys"] for r in records.distinct_keys_approx(spark, folder).collect()}
    exact = {
        r["topic"]: r["n"]
        for r in records.decoded_records(spark, folder).groupBy("topic").agg(F.countDistinct("key").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for topic, n in exact.items():
        assert abs(est[topic] - n) <= 0.05 * n, (topic, est[topic], n)


def test_title_distinct_approx_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = facilities.title_distinct_approx(spark, folder).collect()[0]["n_titles"]
    exact = facilities.title_lines(spark, folder).agg(F.countDistinct("title")).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact
