"""Scratch tables go under the session's shared checkpoint folder."""

from __future__ import annotations

from recordflow.session import checkpoint_root, local_path, scratch_dir, table_path


def test_scratch_folders_are_new_and_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir")
    a, b = scratch_dir(spark, "rejects"), scratch_dir(spark, "rejects")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/rejects-") and b.startswith(root.rstrip("/") + "/rejects-")


def test_paths():
    assert table_path("/data/sf1", "orders") == "/data/sf1/orders.parquet"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("s3://bucket/x") == "s3://bucket/x"
