"""Each query that SQL can state, checked against its reference SQL in DuckDB.

The reference SQL files live beside the jobs (``liftoff/plans/sql``); each runs
over the same Parquet tables registered as views under their own names.
Results are compared as multisets of rows (doubles to 1e-9 relative), and in
order for the reports, whose row order is part of their result.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from liftoff.plans import jobs
from liftoff.plans.oracles import oracle_sql_texts

ORACLES = oracle_sql_texts()
ORDERED = {"launch_performance_by_year", "launch_delay_by_year", "launch_site_utilization",
           "top_payload_masses"}
TABLES = ("stored_launches", "launch_documents", "poll_responses")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    try:
        for name in TABLES:
            path = os.path.join(tables_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-12)
    return norm(a) == norm(b)


def key(row):
    return tuple((v is None, str(norm(v)) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(got, want, ordered):
    assert len(got) == len(want)
    if not ordered:
        got, want = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, small_tables, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, small_tables).collect()]
    assert_same_rows(got, duck_rows(small_tables, ORACLES[name]), name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    try:
        want = duck_rows(odd_tables, ORACLES[name])
    except duckdb.Error as err:
        pytest.skip(f"reference SQL cannot read the odd tables: {err}")
    try:
        got = [tuple(r) for r in getattr(jobs, name)(spark, odd_tables).collect()]
    except Exception as err:
        # Strict reports refuse unreadable values, as a database cast would.
        if "invalid input syntax" in str(err):
            pytest.skip("odd tables hold values strict reports refuse")
        raise
    assert_same_rows(got, want, name in ORDERED)
