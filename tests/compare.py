"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("mortgages", "applicants", "consumer_events", "mortgage_state_changes")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("s", str(v))


def _same(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, data_dir: str, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame and the SQL return the same columns and rows (any order)."""
    cols, expected = duckdb_rows(data_dir, sql)
    actual_rows = spark_df.collect()
    if check_columns:
        assert spark_df.columns == cols, f"columns differ:\n{spark_df.columns}\n{cols}"
    actual = [tuple(r) for r in actual_rows]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    def key(row):
        return tuple(_norm(v) for v in row)

    a_sorted = sorted(actual, key=key)
    e_sorted = sorted(expected, key=key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert all(_same(x, y) for x, y in zip(ra, re_)), f"row differs:\n spark {ra}\n sql   {re_}"
    return len(actual)
