"""The per-mortgage facts table: every flag and first date in one aggregate.

Each per-mortgage measure in the marts is a max (a 0/1 flag) or a min (a first date) over the
events of the mortgage's linked consumers, so duplicate events and duplicate links cannot change
it. That lets one pass replace the separate spine, funnel and intent joins:

1. events are reduced to one row per consumer and month (:func:`consumer_month_activity`);
2. links of the wanted mortgages (orphans dropped) are joined to that on consumer_id;
3. the cohort table is left-joined on mortgage_id and grouped once by mortgage.

The month window sits inside the flag conditions rather than in a filter, so the first intent
date still sees every month. Grouping by the mortgage columns reuses the join's hash partitioning
on mortgage_id, so the aggregate adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import month_index
from cohortscope.operators.cohorts import links

COHORT_COLUMNS = [
    "mortgage_id",
    "lender",
    "mortgage_type",
    "mortgage_state",
    "expiry_date",
    "closed_date",
    "first_email_date",
    "cohort_month",
]


def _any_of(aliases: tuple[str, ...]) -> Column:
    return F.greatest(*[F.col(f"has_{a}") for a in aliases])


def _linked_activity(cohorts: DataFrame, applicants: DataFrame, activity: DataFrame) -> DataFrame:
    # Keep only links of the wanted mortgages before fanning out to each consumer's active months:
    # orphan links (and, for the cohort marts, links of mortgages never emailed) would otherwise
    # multiply through the largest join and be dropped only afterwards.
    wanted = links(applicants).join(cohorts.select("mortgage_id"), "mortgage_id", "left_semi")
    linked = wanted.join(activity, "consumer_id").drop("consumer_id")
    joined = cohorts.select(*COHORT_COLUMNS).join(linked, "mortgage_id", "left")
    return joined.withColumn("_mi", month_index(F.col("event_month"), F.col("cohort_month")))


def _flag(cond: Column, value: Column | None = None) -> Column:
    """1 when some joined row meets ``cond`` (and ``value`` is 1), else 0; never null."""
    hit = F.when(cond, value if value is not None else F.lit(1)).otherwise(0)
    return F.coalesce(F.max(hit), F.lit(0)).cast("int")


def mortgage_facts(
    cohorts: DataFrame,
    applicants: DataFrame,
    activity: DataFrame,
    window: tuple[int, int] = config.DEFAULT_WINDOW,
) -> DataFrame:
    """One row per row of ``cohorts`` (every mortgage) with the flags all rule sets need.

    reached_<stage>: some linked consumer produced that exact alias in the window.
    engaged_month_k: any engagement alias of the ``MODEL`` rules in month k.
    timing_m<k>: any engagement alias of the ``NOTEBOOK`` rules (no intent) in month k.
    first_intent_date: earliest intent by a linked consumer, at any time.
    """
    lo, hi = window
    mi = F.col("_mi")
    in_window = mi.between(lo, hi)
    aggs = [_flag(in_window, F.col(f"has_{s}")).alias(f"reached_{s}") for s in config.STAGES]
    model_aliases = config.MODEL.engagement_aliases
    timing_aliases = config.NOTEBOOK.engagement_aliases
    aggs += [_flag(mi == k, _any_of(model_aliases)).alias(f"engaged_month_{k}") for k in (1, 2, 3)]
    aggs += [_flag(mi == k, _any_of(timing_aliases)).alias(f"timing_m{k}") for k in (1, 2, 3)]
    aggs.append(F.min("first_intent_date").alias("first_intent_date"))
    return _linked_activity(cohorts, applicants, activity).groupBy(*COHORT_COLUMNS).agg(*aggs)


def adhoc_facts(
    cohorts: DataFrame,
    applicants: DataFrame,
    activity: DataFrame,
    window: tuple[int, int] = config.ADHOC.window,
) -> DataFrame:
    """Month flags under the standalone report's rules, for the rows of ``cohorts``.

    Engagement is any non-null alias other than the anchor under case-blind comparison (unknown
    aliases included); intent is a case-blind 'intent' within the window.
    """
    lo, hi = window
    mi = F.col("_mi")
    aggs = [_flag(mi == k, F.col("has_any_ci")).alias(f"engaged_month_{k}") for k in (1, 2, 3)]
    aggs.append(_flag(mi.between(lo, hi), F.col("has_any_ci")).alias("engaged_m1_to_m3"))
    aggs.append(_flag(mi.between(lo, hi), F.col("has_intent_ci")).alias("had_intent"))
    return _linked_activity(cohorts, applicants, activity).groupBy(*COHORT_COLUMNS).agg(*aggs)
