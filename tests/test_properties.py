"""Invariants: repeated events and links change no flag; marts add up; flags are consistent."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortscope.plans.models import Models
from cohortscope.sources import Sources, read_sources


def _set(df):
    return set(map(tuple, df.collect()))


def test_repeated_events_and_links_change_nothing(spark, sf0001):
    s = read_sources(spark, sf0001)
    # copies get larger ids, so the primary consumer (lowest applicant id) stays the same
    relinked = s.applicants.withColumn("applicant_id", F.col("applicant_id") + 10**17)
    doubled = Sources(s.mortgages, s.applicants.unionByName(relinked), s.events.unionByName(s.events))
    for name in ("mart_mortgage_detail", "engagement_funnel", "signal_base", "cohort_outcome_report"):
        assert _set(getattr(Models(s), name)) == _set(getattr(Models(doubled), name)), name


def test_flags_are_consistent(spark, sf001):
    m = Models.from_dir(spark, sf001)
    spine = m.engagement_spine
    bad = spine.filter(
        F.col("engaged_m1_to_m3") != F.greatest("engaged_month_1", "engaged_month_2", "engaged_month_3")
    )
    assert bad.count() == 0
    joined = spine.join(m.engagement_funnel, "mortgage_id")
    assert joined.filter(F.col("had_intent") != F.col("reached_intent")).count() == 0


def test_lender_counts_add_up_to_cohort_summary(spark, sf001):
    m = Models.from_dir(spark, sf001)
    counts = ["total_mortgages", "mortgages_clicked", "mortgages_intent", "total_switched", "total_open"]
    by_lender = m.mart_cohort_engagement.groupBy("cohort_month").agg(*[F.sum(c).alias(c) for c in counts])
    summary = m.mart_cohort_summary.select("cohort_month", *counts)
    assert _set(by_lender) == _set(summary)


def test_partitioning_changes_nothing(spark, sf0001):
    s = read_sources(spark, sf0001)
    spread = Sources(s.mortgages.repartition(7), s.applicants.repartition(5), s.events.repartition(11))
    assert _set(Models(s).mart_cohort_engagement) == _set(Models(spread).mart_cohort_engagement)


def test_approximate_quantiles_stay_within_one_percent(spark, sf001):
    from cohortscope.operators import signals as SG

    base = Models.from_dir(spark, sf001).signal_base
    values = sorted(
        r[0] for r in base.filter("had_intent = 1 AND days_to_intent IS NOT NULL").select("days_to_intent").collect()
    )
    n = len(values)
    for r in SG.approx_days_to_intent_quantiles(base).collect():
        assert r["n"] == n
        below = sum(v < r["value"] for v in values)
        at_or_below = sum(v <= r["value"] for v in values)
        target = r["quantile"] * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
