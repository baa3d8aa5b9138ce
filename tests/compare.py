"""Result comparison shared by the tests: Spark rows against DuckDB rows.

Both sides are turned into multisets of plain tuples in the column order of
the Spark result: bytes become upper-case hex, timestamps naive UTC
datetimes, lists tuples and floats are rounded.
"""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex().upper()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], collections.Counter]:
    cols = df.columns
    return cols, collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duckdb_rows(con, sql: str, cols: list[str]) -> collections.Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return collections.Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def diff(a: collections.Counter, b: collections.Counter, limit: int = 5) -> str:
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"only in Spark ({sum((a - b).values())}): {extra}\nonly in SQL ({sum((b - a).values())}): {missing}"
