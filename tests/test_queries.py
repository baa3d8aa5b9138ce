"""Every job that has reference SQL returns exactly what the SQL returns,
as a multiset of rows, over the sf0.01 tables and over the odd tables
(nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from recordflow.plans import cells, facilities, files, records
from recordflow.plans.sql import reference_sql, reference_sql_names

PLAN_MODULES = (records, cells, facilities, files)
NAMES = reference_sql_names()


def job(name):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_connection(folder)


def test_every_reference_sql_has_a_job():
    assert NAMES
    for name in NAMES:
        job(name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    cols, got = spark_rows(job(name)(spark, folder))
    want = duckdb_rows(con, reference_sql(name), cols)
    assert got == want, diff(got, want)
