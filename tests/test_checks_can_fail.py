"""Checks that pass on clean data must report deliberate violations (made-up rows)."""

from __future__ import annotations

import datetime as dt

from cohortscope import config
from cohortscope.operators import quality as Q


def test_unique_reports_repeated_values(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "mortgage_id long")
    rows = Q.check_unique(df, "mortgage_id").collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [("1", 2)]


def test_unique_formats_dates(spark):
    d = dt.date(2025, 2, 1)
    df = spark.createDataFrame([(d,), (d,)], "cohort_month date")
    assert Q.check_unique(df, "cohort_month").first()["value"] == "2025-02-01"


def test_accepted_values_is_exact_and_lets_nulls_pass(spark):
    df = spark.createDataFrame([("open",), ("Open",), ("open ",), ("closed",), (None,), ("closed",)], "mortgage_state string")
    rows = {r["value"]: r["occurrences"] for r in Q.check_accepted_values(df, "mortgage_state", config.STATES).collect()}
    assert rows == {"Open": 1, "open ": 1, "closed": 2}


def test_single_cohort_finds_duplicated_rows(spark):
    rows = [(1, dt.date(2025, 1, 1)), (1, dt.date(2025, 2, 1)), (2, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 1))]
    df = spark.createDataFrame(rows, "mortgage_id long, cohort_month date")
    assert [(r[0], r[1]) for r in Q.check_single_cohort(df).collect()] == [(1, 2)]


def test_not_null_counts_each_column(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "a long, b string")
    got = {r["column_name"]: r["null_rows"] for r in Q.check_not_null(df, ["a", "b"]).collect()}
    assert got == {"a": 1, "b": 2}


def test_relationships_count_child_rows(spark):
    parent = spark.createDataFrame([(1,), (2,)], "mortgage_id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "mortgage_id long")
    rows = Q.check_relationships(child, "mortgage_id", parent, "mortgage_id").collect()
    assert [(r["mortgage_id"], r["child_rows"]) for r in rows] == [(3, 2)]
