"""Joins with the mortgages shuffle them, however small Spark takes their file to be."""

from __future__ import annotations

import pytest

from cohortscope.plans import jobs
from cohortscope.plans.models import Models

JOBS = [
    "attributed_events",
    "check_not_null",
    "check_relationships",
    "check_single_cohort",
    "check_unique",
    "cohort_rate_matrix",
    "dq_orphan_impact",
    "engagement_funnel",
    "engagement_spine",
    "engagement_timing_flags",
    "expiry_timing_outcomes",
    "funnel_conversion",
    "intent_odds_ratio",
    "intent_switch_rate",
    "last_email_attribution",
    "mart_cohort_engagement",
    "mart_cohort_summary",
    "outcome_by_funnel_stage",
    "signal_base",
    "skewed_consumer_report",
]
#: What jobs that run in several steps compute first.
FRAMES = [
    "signal_frame",
    "signal_base",
    "adhoc_cohort",
    "all_facts",
]


def broadcast_sides(plan: str) -> list[str]:
    """The part of a plan below each broadcast."""
    lines, sides = plan.split("\n"), []
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            sides.append("\n".join(lines[i + 1 : end]))
    return sides


def assert_mortgages_stay(df) -> None:
    for side in broadcast_sides(df._jdf.queryExecution().executedPlan().toString()):
        assert "mortgages.parquet" not in side or "Aggregate" in side or "Join" in side, side


@pytest.mark.parametrize("name", JOBS)
def test_jobs_do_not_broadcast_mortgages(spark, sf0001, name):
    assert_mortgages_stay(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", FRAMES)
def test_frames_do_not_broadcast_mortgages(spark, sf0001, name):
    assert_mortgages_stay(getattr(Models.from_dir(spark, sf0001), name))
