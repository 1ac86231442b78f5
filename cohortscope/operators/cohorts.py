"""First-contact cohorts and event attribution through the applicant bridge.

Engagement events carry no mortgage id, so they reach a mortgage only through the consumers linked
to it. The bridge is many-to-many, and one consumer (an adviser) can hold a large share of all
events. Operators that only need per-mortgage flags or first dates therefore reduce events to one
row per consumer and calendar month *before* the join (see :func:`consumer_month_activity`); the
map-side partial aggregate collapses a hot consumer to a few hundred rows before any shuffle.
Operators that must return event rows join on (consumer, event month), which spreads a hot
consumer over every month it was active; adaptive execution splits a key that is still hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import month_start


def links(applicants: DataFrame) -> DataFrame:
    """Staged applicant rows usable as links: both keys non-null. Repeats are kept.

    Every consumer of a link reaches its mortgage; repeated links only repeat join rows, which
    min/max aggregates ignore, so no de-duplication shuffle is spent here.
    """
    return applicants.filter(F.col("mortgage_id").isNotNull() & F.col("consumer_id").isNotNull()).select(
        "mortgage_id", "consumer_id"
    )


def first_email(events: DataFrame, anchor: str = config.ANCHOR_ALIAS, lowercase: bool = False) -> DataFrame:
    """Earliest anchor event per mortgage id named on the email itself.

    An email is a staged event whose alias equals ``anchor`` (after lower-casing when
    ``lowercase``) with a mortgage id and a date. Ids missing from the mortgage table are kept.
    """
    alias = F.lower(F.col("event_alias")) if lowercase else F.col("event_alias")
    emails = events.filter(
        (alias == anchor) & F.col("mortgage_id").isNotNull() & F.col("event_date").isNotNull()
    )
    return (
        emails.groupBy("mortgage_id")
        .agg(F.min("event_date").alias("first_email_date"))
        .select("mortgage_id", "first_email_date", month_start(F.col("first_email_date")).alias("cohort_month"))
    )


def mortgage_cohorts(mortgages: DataFrame, first_emails: DataFrame) -> DataFrame:
    """Every staged mortgage with its first email date and cohort month (null if never emailed).

    Later joins with it sort and merge: where only its ids are used, Spark drops the join with the emails and
    would take the ids for a table small enough to send to every task.
    """
    cohorts = mortgages.select(
        "mortgage_id", "lender", "mortgage_type", "mortgage_state", "expiry_date", "closed_date"
    ).join(first_emails, "mortgage_id", "left")
    return cohorts.hint("merge")


def cohort_only(cohorts: DataFrame) -> DataFrame:
    """The cohort: mortgages with a first email."""
    return cohorts.filter(F.col("first_email_date").isNotNull())


def window_months(cohort_links: DataFrame, window: tuple[int, int]) -> DataFrame:
    """One row per link and month index in the window, with that calendar month's first day."""
    lo, hi = window
    return cohort_links.withColumn("months_since_start", F.explode(F.sequence(F.lit(lo), F.lit(hi)))).withColumn(
        "event_month", F.add_months(F.col("cohort_month"), F.col("months_since_start") - 1)
    )


def attributed_events(
    events: DataFrame,
    applicants: DataFrame,
    cohorts: DataFrame,
    window: tuple[int, int] = config.DEFAULT_WINDOW,
) -> DataFrame:
    """Credit each engagement event in full to every cohort mortgage of its consumer.

    Only months ``window`` after the first email count (days before the email in its month are
    month 1). The event's own mortgage id is ignored; repeated events and links repeat rows.

    The month window becomes part of the equi-join key: each cohort link is expanded to the
    calendar months it covers, so the join runs on (consumer_id, event_month) with no residual
    range filter and a busy consumer's events spread over one key per month. Both sides are plain
    shuffles, so adaptive execution can deal a hot key's events to several tasks.
    """
    engagement = events.filter(
        (F.col("event_category") == config.CATEGORY_ENGAGEMENT)
        & F.col("event_date").isNotNull()
        & F.col("consumer_id").isNotNull()
    ).select(
        "consumer_id", "event_id", "event_alias", "event_date", month_start(F.col("event_date")).alias("event_month")
    )
    cohort_links = links(applicants).join(
        cohort_only(cohorts).select("mortgage_id", "first_email_date", "cohort_month"), "mortgage_id"
    )
    expanded = window_months(cohort_links, window)
    joined = engagement.join(expanded, ["consumer_id", "event_month"])
    return joined.select(
        "mortgage_id",
        "consumer_id",
        "event_id",
        "event_alias",
        "event_date",
        "first_email_date",
        "cohort_month",
        F.col("months_since_start").cast("int").alias("months_since_start"),
    )


def first_intent(events: DataFrame, applicants: DataFrame, intent_alias: str = "intent") -> DataFrame:
    """Earliest intent date per link mortgage id, at any time, ignoring the event's mortgage id.

    Orphan mortgage ids and mortgages never emailed are included. Intent dates are reduced to one
    per consumer before the bridge join.
    """
    per_consumer = (
        events.filter(
            (F.col("event_alias") == intent_alias)
            & F.col("event_date").isNotNull()
            & F.col("consumer_id").isNotNull()
        )
        .groupBy("consumer_id")
        .agg(F.min("event_date").alias("first_intent_date"))
    )
    return (
        links(applicants)
        .join(per_consumer, "consumer_id")
        .groupBy("mortgage_id")
        .agg(F.min("first_intent_date").alias("first_intent_date"))
    )


def primary_consumer(applicants: DataFrame) -> DataFrame:
    """One consumer per bridge mortgage id: the one on its lowest applicant id.

    Rows with a null consumer are skipped; a mortgage whose rows all lack a consumer gets null.
    """
    pick = F.min(F.when(F.col("consumer_id").isNotNull(), F.struct("applicant_id", "consumer_id")))
    return (
        applicants.filter(F.col("mortgage_id").isNotNull())
        .groupBy("mortgage_id")
        .agg(pick.alias("_first"))
        .select("mortgage_id", F.col("_first.consumer_id").alias("consumer_id"))
    )


def consumer_month_activity(events: DataFrame) -> DataFrame:
    """Reduce the staged event log to one row per (consumer_id, event_month).

    Flags say whether the consumer produced each funnel alias that month (exact, case-sensitive
    match), whether it produced any non-anchor alias or an intent under case-blind comparison, and
    the first intent date of the month. Every per-mortgage flag and first date is a max or min over
    these rows, so the reduction loses nothing the marts need while bounding each consumer to one
    row per active month before the many-to-many bridge join.
    """
    alias = F.col("event_alias")
    lower = F.lower(alias)
    flags = [F.max(F.when(alias == s, 1).otherwise(0)).cast("byte").alias(f"has_{s}") for s in config.STAGES]
    return (
        events.filter(F.col("consumer_id").isNotNull() & F.col("event_date").isNotNull() & alias.isNotNull())
        .groupBy("consumer_id", month_start(F.col("event_date")).alias("event_month"))
        .agg(
            *flags,
            F.max(F.when(lower != config.ANCHOR_ALIAS, 1).otherwise(0)).cast("byte").alias("has_any_ci"),
            F.max(F.when(lower == "intent", 1).otherwise(0)).cast("byte").alias("has_intent_ci"),
            F.min(F.when(alias == "intent", F.col("event_date"))).alias("first_intent_date"),
        )
    )
