"""Where the three metric rule sets disagree about a mortgage, which explains why their reports differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.config import ADHOC, ANCHOR_ALIAS, MODEL, NOTEBOOK, Rules
from cohortscope.functions import month_index, month_start
from cohortscope.operators.cohorts import links


def cohort_months(events: DataFrame) -> DataFrame:
    """Cohort month per emailed mortgage id, with exact aliases (null if none match) and with case-blind ones."""
    alias, date = F.col("event_alias"), F.col("event_date")
    emails = events.where((F.lower(alias) == ANCHOR_ALIAS) & F.col("mortgage_id").isNotNull() & date.isNotNull())
    return emails.groupBy("mortgage_id").agg(
        month_start(F.min(F.when(alias == ANCHOR_ALIAS, date))).alias("cohort_month_model"),
        month_start(F.min(date)).alias("cohort_month_adhoc"),
    )


def _flags(rules: Rules) -> list[Column]:
    """Engaged and intent of a mortgage under ``rules``, over its consumers' active months; null outside the cohort."""
    cohort_month = F.col("cohort_month_adhoc" if rules.lowercase_aliases else "cohort_month_model")
    in_window = month_index(F.col("event_month"), cohort_month).between(*rules.window)
    aliases = rules.engagement_aliases
    engaged = F.col("has_any_ci") if aliases is None else F.greatest(*[F.col(f"has_{a}") for a in aliases])
    intent = F.col("has_intent_ci" if rules.lowercase_aliases else "has_intent")

    def flag(counts: Column, value: Column) -> Column:
        return F.max(F.when(cohort_month.isNotNull(), F.coalesce(F.when(counts, value), F.lit(0)))).cast("int")

    return [
        flag(in_window, engaged).alias(f"engaged_{rules.name}"),
        flag(in_window if rules.windowed_intent else F.lit(True), intent).alias(f"intent_{rules.name}"),
    ]


def rule_set_differences(mortgages: DataFrame, applicants: DataFrame, events: DataFrame, activity: DataFrame) -> DataFrame:
    """Mortgages whose cohort month, engagement or intent is not the same under all rule sets.

    Takes the staged tables and :func:`cohortscope.operators.cohorts.consumer_month_activity`. Null
    means that the mortgage is outside the rule set's cohort; it equals null and differs from 0. One
    join of emailed mortgages with their consumers' active months serves all rule sets.
    """
    months = cohort_months(events)
    linked = links(applicants).join(months, "mortgage_id", "left_semi").join(activity, "consumer_id")
    rule_sets = (MODEL, ADHOC, NOTEBOOK)
    flags = months.join(linked, "mortgage_id", "left").groupBy(*months.columns).agg(*[f for r in rule_sets for f in _flags(r)])

    def all_equal(*names: str) -> Column:
        first, *others = map(F.col, names)
        same = F.lit(True)
        for other in others:
            same &= first.eqNullSafe(other)
        return same

    engaged, intent = ([f"{what}_{r.name}" for r in rule_sets] for what in ("engaged", "intent"))
    agree = all_equal("cohort_month_model", "cohort_month_adhoc") & all_equal(*engaged) & all_equal(*intent)
    found = mortgages.select("mortgage_id", "lender").join(flags.where(~agree), "mortgage_id")
    return found.select("mortgage_id", "lender", "cohort_month_model", "cohort_month_adhoc", *engaged, *intent)
