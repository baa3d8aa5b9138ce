"""End-to-end jobs over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the input
tables are read from ``tables_dir`` by name. Jobs that divert rejected
rows or write intermediate tables put them under the session's shared
checkpoint folder (see ``recordflow.session``).
"""
