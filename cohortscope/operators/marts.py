"""Cohort marts and the standalone outcome reports.

Rates are ``pct(n, d)``: ``100 * n / d`` rounded half up to one decimal, where ``d`` is the number
of cohort mortgage rows in the group. Outcome counts compare the raw state exactly; other and null
states count in no outcome but stay in the denominator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.functions import pct_half_up


def _count_state(state: str) -> Column:
    return F.count_if(F.col("mortgage_state") == state)


def _sum(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def _engagement_measures(with_stages: bool) -> list[Column]:
    """Aggregates over per-mortgage rows holding engaged_month_*, engaged_m1_to_m3, had_intent."""
    n = F.count(F.lit(1))
    out = [F.count_distinct("mortgage_id").alias("total_mortgages")]
    for k in ("1", "2", "3"):
        out.append(pct_half_up(_sum(f"engaged_month_{k}"), n).alias(f"engagement_rate_m{k}"))
    out.append(pct_half_up(_sum("engaged_m1_to_m3"), n).alias("engagement_rate_m1_to_m3"))
    if with_stages:
        out += [
            _sum("reached_email_clicked").alias("mortgages_clicked"),
            _sum("reached_logged_in").alias("mortgages_logged_in"),
            _sum("reached_subtopic_read").alias("mortgages_subtopic_read"),
            _sum("reached_start_review").alias("mortgages_start_review"),
            _sum("reached_intent").alias("mortgages_intent"),
        ]
    out.append(pct_half_up(_sum("had_intent"), n).alias("intent_rate"))
    return out


def _outcomes(order: tuple[str, ...]) -> list[Column]:
    n = F.count(F.lit(1))
    counts = {s: _count_state(s).alias(f"total_{s}") for s in ("open", "switched", "redeemed")}
    return [
        *[counts[s] for s in order],
        pct_half_up(_count_state("switched"), n).alias("switch_rate"),
        pct_half_up(_count_state("redeemed"), n).alias("redemption_rate"),
    ]


def _cohort_measures(detail: DataFrame, keys: list[str]) -> DataFrame:
    return detail.groupBy(*keys).agg(
        *_engagement_measures(with_stages=True), *_outcomes(("switched", "redeemed", "open"))
    )


def mart_cohort_engagement(detail: DataFrame) -> DataFrame:
    """Per lender and cohort month: size, engagement and intent rates, stage counts, outcomes.

    ``detail`` is one row per cohort mortgage (see ``mart_mortgage_detail``). A null lender forms
    its own group; spelling variants of a lender are separate groups.
    """
    return _cohort_measures(detail, ["lender", "cohort_month"])


def mart_cohort_summary(detail: DataFrame) -> DataFrame:
    """The same sixteen measures per cohort month over all lenders, recomputed from mortgage rows."""
    return _cohort_measures(detail, ["cohort_month"])


def cohort_outcome_report(adhoc: DataFrame) -> DataFrame:
    """Lender-by-cohort report under the standalone rules: rates without stage counts.

    ``adhoc`` is one row per cohort mortgage from :func:`cohortscope.operators.facts.adhoc_facts`.
    """
    return adhoc.groupBy("lender", "cohort_month").agg(
        *_engagement_measures(with_stages=False), *_outcomes(("open", "switched", "redeemed"))
    )


def lender_outcomes(cohort: DataFrame) -> DataFrame:
    """Outcome mix per lender over a cohort, plus a grand-total row (``is_total`` true, lender null).

    The total is a global aggregate, so it is present (with zero counts) even for an empty cohort;
    a null lender forms its own non-total group.
    """
    n = F.count(F.lit(1))
    measures = [
        n.alias("total_mortgages"),
        _count_state("open").alias("total_open"),
        _count_state("switched").alias("total_switched"),
        _count_state("redeemed").alias("total_redeemed"),
        pct_half_up(_count_state("open"), n).alias("open_rate"),
        pct_half_up(_count_state("switched"), n).alias("switch_rate"),
        pct_half_up(_count_state("redeemed"), n).alias("redemption_rate"),
    ]
    per_lender = cohort.groupBy("lender").agg(*measures).withColumn("is_total", F.lit(False))
    total = (
        cohort.agg(*measures)
        .withColumn("lender", F.lit(None).cast("string"))
        .withColumn("is_total", F.lit(True))
    )
    columns = [
        "lender",
        "is_total",
        "total_mortgages",
        "total_open",
        "total_switched",
        "total_redeemed",
        "open_rate",
        "switch_rate",
        "redemption_rate",
    ]
    return per_lender.select(*columns).unionByName(total.select(*columns))
