"""Structured Streaming jobs: the cell table, micro-batch ingest, stream runs
and streaming aggregates over folders of arriving files."""
