"""Per-mortgage engagement models: the monthly spine, the funnel and the mortgage detail mart.

All three are projections of :func:`cohortscope.operators.facts.mortgage_facts` over the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import stage_label

FUNNEL_LABELS = (config.NO_ENGAGEMENT, *config.STAGES)
SPINE_COLUMNS = (
    "mortgage_id",
    "lender",
    "cohort_month",
    "mortgage_state",
    "first_email_date",
    "engaged_month_1",
    "engaged_month_2",
    "engaged_month_3",
    "had_intent",
    "engaged_m1_to_m3",
)


def highest_stage(prefix: str = "reached_") -> Column:
    """Highest stage number (1-6) whose flag is 1, or 0. Stages may be skipped."""
    return F.greatest(*[F.col(f"{prefix}{s}") * (i + 1) for i, s in enumerate(config.STAGES)], F.lit(0)).cast("int")


def engagement_spine(facts: DataFrame) -> DataFrame:
    """Per cohort mortgage: engaged in months 1, 2, 3, any of them, and intent within them."""
    any_month = F.greatest(*[F.col(f"engaged_month_{k}") for k in (1, 2, 3)])
    return facts.withColumns({"had_intent": F.col("reached_intent"), "engaged_m1_to_m3": any_month}).select(*SPINE_COLUMNS)


def engagement_funnel(facts: DataFrame) -> DataFrame:
    """Per cohort mortgage: which of the six stages its consumers reached in months 1-3, and the highest."""
    stage = highest_stage()
    return facts.select(
        "mortgage_id",
        "lender",
        "cohort_month",
        "mortgage_state",
        *[F.col(f"reached_{s}") for s in config.STAGES],
        stage.alias("funnel_stage_reached"),
        stage_label(stage, FUNNEL_LABELS).alias("funnel_stage_label"),
    )


def mart_mortgage_detail(facts: DataFrame) -> DataFrame:
    """One row per cohort mortgage with flags, funnel stage and day counts.

    days_to_intent uses the first intent at any time, so it can be set (or negative) while the
    windowed had_intent is 0. days_to_close ignores the state. intent_before_close needs both dates.
    """
    months = [F.col(f"engaged_month_{k}") for k in (1, 2, 3)]
    stage = highest_stage()
    intent = F.col("first_intent_date")
    closed = F.col("closed_date")
    return facts.select(
        "mortgage_id",
        "lender",
        "cohort_month",
        "mortgage_state",
        "expiry_date",
        "closed_date",
        "first_email_date",
        *months,
        F.greatest(*months).alias("engaged_m1_to_m3"),
        F.col("reached_intent").alias("had_intent"),
        *[F.col(f"reached_{s}") for s in config.ENGAGEMENT_ALIASES],
        stage_label(stage, FUNNEL_LABELS).alias("funnel_stage_label"),
        stage.alias("funnel_stage_reached"),
        F.datediff(intent, F.col("first_email_date")).alias("days_to_intent"),
        F.datediff(closed, F.col("first_email_date")).alias("days_to_close"),
        F.when(intent.isNotNull() & closed.isNotNull() & (intent <= closed), 1).otherwise(0).alias(
            "intent_before_close"
        ),
    )
