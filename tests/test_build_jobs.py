"""Jobs that write tables: read-back equality and replace-on-rerun."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortscope.plans.build import model_build, publish_staged_events, read_staged_events
from cohortscope.plans.models import Models


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_staged_events_read_back_equal_and_rerun_replaces(spark, sf0001, tmp_path):
    out = str(tmp_path / "events_by_month")
    first = _rows(publish_staged_events(spark, sf0001, out))
    again = _rows(publish_staged_events(spark, sf0001, out))
    assert first == again
    staged = Models.from_dir(spark, sf0001).stg_events
    assert _rows(read_staged_events(spark, out)) == _rows(staged)
    assert sum(n for _, n in first) == staged.count()
    assert any(month is None for month, _ in first)  # rows without a date keep their own partition
    by_month = read_staged_events(spark, out, keep_month=True).filter(F.col("event_month") == F.lit("2025-01-01"))
    assert by_month.count() == staged.filter(F.trunc("event_date", "month") == F.lit("2025-01-01")).count()


def test_model_build_replaces_on_rerun(spark, sf0001, tmp_path):
    out = str(tmp_path / "models")
    first = dict(_rows(model_build(spark, sf0001, out)))
    again = dict(_rows(model_build(spark, sf0001, out)))
    assert first == again
    m = Models.from_dir(spark, sf0001)
    assert first["mart_mortgage_detail"] == m.mart_mortgage_detail.count()
    assert _rows(spark.table("mart_cohort_engagement")) == _rows(m.mart_cohort_engagement)
