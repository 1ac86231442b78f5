"""The command line runs a named query and gates a run on the quality checks."""

from __future__ import annotations

from cohortscope.cli import main


def test_query_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["query", "mart_cohort_summary", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_query_is_rejected(sf0001):
    assert main(["query", "no_such_query", "--data", sf0001]) == 2


def test_quality_gate_fails_on_violations(spark, sf0001, tmp_path):
    # the tables carry repeated event ids and orphan links, so some checks fail
    assert main(["quality-report", "--data", sf0001, "--out", str(tmp_path / "q")]) == 1
