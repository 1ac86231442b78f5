"""Named jobs: each takes a session and a folder holding the raw Parquet tables
(``mortgages.parquet``, ``applicants.parquet``, ``consumer_events.parquet``) and returns the
result DataFrame. Some write a small table first that several parts of the result are read from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortscope.functions import repair_alias as _repair
from cohortscope.operators import attribution as _at
from cohortscope.operators import audience as _au
from cohortscope.operators import history as _hi
from cohortscope.operators import households as _hh
from cohortscope.operators import journeys as _jo
from cohortscope.operators import matching as _ma
from cohortscope.operators import outreach as _or
from cohortscope.operators import priorities as _pr
from cohortscope.operators import profiling as _pf
from cohortscope.operators import quality as _q
from cohortscope.operators import ranges as _ra
from cohortscope.operators import regression as _reg
from cohortscope.operators import rule_sets as _rs
from cohortscope.operators import signals as _sg
from cohortscope.operators import survival as _su
from cohortscope.plans import build as _build
from cohortscope.plans.models import Models
from cohortscope.session import shared_dir
from cohortscope.sources import read_state_changes as _read_state_changes


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_dir(spark, data_dir)


# staging
def stg_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged mortgages: lender renamed, dates typed, open-with-close-date flag."""
    return _models(spark, data_dir).stg_mortgages


def stg_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged applicant bridge with renamed foreign keys."""
    return _models(spark, data_dir).stg_applicants


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged event log: dates, repaired aliases, categories and the no-mortgage flag."""
    return _models(spark, data_dir).stg_events


# cohorts and attribution
def first_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """First email date and cohort month per emailed mortgage id."""
    return _models(spark, data_dir).first_email


def mortgage_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mortgage with its first email date and cohort month."""
    return _models(spark, data_dir).mortgage_cohorts


def attributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events credited to each cohort mortgage of their consumer in months 1-3."""
    return _models(spark, data_dir).attributed_events


def engagement_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly engagement and windowed intent flags per cohort mortgage."""
    return _models(spark, data_dir).engagement_spine


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stages reached in months 1-3 per cohort mortgage, with the highest stage."""
    return _models(spark, data_dir).engagement_funnel


def first_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest intent date per bridge mortgage id, at any time."""
    return _models(spark, data_dir).first_intent


def primary_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer on each mortgage's lowest applicant id."""
    return _models(spark, data_dir).primary_consumer


# marts and reports
def mart_cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement, funnel and outcome measures per lender and cohort month."""
    return _models(spark, data_dir).mart_cohort_engagement


def mart_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort measures per cohort month across all lenders."""
    return _models(spark, data_dir).mart_cohort_summary


def mart_mortgage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One detail row per cohort mortgage with flags, stage and day counts."""
    return _models(spark, data_dir).mart_mortgage_detail


def cohort_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standalone lender-by-cohort report with case-blind aliases and broad engagement."""
    return _models(spark, data_dir).cohort_outcome_report


def lender_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome mix per lender over the standalone report's cohort, with a total row."""
    return _models(spark, data_dir).lender_outcomes


# signals analysis


def signal_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mortgage with consumer, first dates, stage flags, outcomes and day counts."""
    return _models(spark, data_dir).signal_base


def universe_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six independent universe counts over the whole book."""
    m = _models(spark, data_dir)
    return _sg.universe_waterfall(m.signal_base, m.sources.events)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts, shares, step changes and drop-offs over the email cohort."""
    return _sg.funnel_conversion(_models(spark, data_dir).signal_base)


def funnel_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts and shares per lender over its email cohort."""
    return _sg.funnel_by_lender(_models(spark, data_dir).signal_base)


def open_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open mortgages split into post-expiry and pre-expiry on the reporting date."""
    return _sg.open_expiry_status(_models(spark, data_dir).stg_mortgages)


def outcome_by_funnel_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome mix by highest funnel stage over all mortgages."""
    return _sg.outcome_by_funnel_stage(_models(spark, data_dir).signal_base)


def intent_switch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch rate with and without an intent signal."""
    return _sg.intent_switch_rate(_models(spark, data_dir).signal_base)


def intent_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of switching, intent against no intent."""
    return _sg.intent_odds_ratio(_models(spark, data_dir).signal_base)


def days_to_intent_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal-width bins of days from first email to first intent."""
    return _sg.days_to_intent_histogram(_models(spark, data_dir).signal_base)


def days_to_intent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of days to first intent."""
    return _sg.days_to_intent_quantiles(_models(spark, data_dir).signal_base)


def approx_days_to_intent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of days to first intent."""
    return _sg.approx_days_to_intent_quantiles(_models(spark, data_dir).signal_base)


def cohort_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent, switch and click rates per cohort month of at least ten mortgages."""
    return _sg.cohort_rate_matrix(_models(spark, data_dir).signal_base)


def engagement_timing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month 1-3 engagement (no intent) per cohort mortgage, with intent and switch flags."""
    return _models(spark, data_dir).engagement_timing_flags


def timing_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent and switch rates of engaged versus not engaged mortgages, per month."""
    return _sg.timing_outcome_rates(_models(spark, data_dir).engagement_timing_flags)


def first_engagement_month_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent and outcomes by the first month in which a mortgage engaged, or never, without overlap."""
    return _sg.first_engagement_month_outcomes(_models(spark, data_dir).signal_frame)


# outreach


def email_reach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts of the book the emails miss, by lender, product type and applicant on file."""
    m = _models(spark, data_dir)
    return _or.email_reach_profile(m.mortgage_cohorts, m.stg_applicants)


def expiry_timing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent and outcomes by months from the first email to the end of the deal."""
    return _or.expiry_timing_outcomes(_models(spark, data_dir).signal_base)


def lender_cohort_switch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome shares of each lender's cohorts at every month end."""
    return _or.lender_cohort_switch_trend(_models(spark, data_dir).mortgage_cohorts, _read_state_changes(spark, data_dir))


def last_email_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engagement event with the one mortgage its consumer was last emailed about."""
    m = _models(spark, data_dir)
    return _at.last_email_attribution(m.sources.events, m.stg_applicants, m.stg_mortgages)


def skewed_consumer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, linked mortgages and attributed rows of each consumer."""
    m = _models(spark, data_dir)
    return _at.skewed_consumer_report(m.stg_events, m.stg_applicants, m.mortgage_cohorts)


# states over time


def time_to_switch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each lender's emailed mortgages not yet switched, by days since the first email."""
    return _su.time_to_switch_curve(_models(spark, data_dir).mortgage_cohorts, _read_state_changes(spark, data_dir))


def mortgage_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mortgage's states as periods of validity."""
    return _hi.mortgage_state_history(_models(spark, data_dir).stg_mortgages, _read_state_changes(spark, data_dir))


def emails_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails about mortgages that had already switched or been redeemed."""
    return _hi.emails_after_close(_models(spark, data_dir).stg_events, mortgage_state_history(spark, data_dir))


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each mortgage id occurs in the four extracts, and whether its recorded states agree."""
    s = _models(spark, data_dir).sources
    return _hi.reconcile_extracts(s.mortgages, s.applicants, s.events, _read_state_changes(spark, data_dir))


# people


def matched_email_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits and switching of emailed mortgages, of never-emailed ones, and of those weighted to look alike."""
    m = _models(spark, data_dir)
    return _ma.matched_email_effect(m.signal_base, m.stg_applicants)


def review_to_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who goes on from a first review to an intent, how fast, and whether they switched."""
    m = _models(spark, data_dir)
    return _jo.review_to_intent(m.sources.events, m.stg_applicants, m.stg_mortgages)


def frequent_stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of funnel stages that at least one in a hundred people go through."""
    return _jo.frequent_stage_paths(_models(spark, data_dir).sources.events)


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household of every linked consumer, joined through shared mortgages."""
    return _hh.households(_models(spark, data_dir).stg_applicants)


def outreach_experiment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open mortgages never emailed, split at random into an email and a control group by household."""
    m = _models(spark, data_dir)
    return _hh.outreach_experiment_groups(m.stg_mortgages, m.first_email, m.stg_applicants)


def active_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different people active per day, week and four weeks, read from stored daily summaries."""
    path = _out(spark, f"daily_audience-{uuid.uuid4().hex[:12]}")
    summaries = _au.daily_summaries(_models(spark, data_dir).stg_events)
    summaries.write.parquet(path)
    return _au.active_consumers(spark.read.schema(summaries.schema).parquet(path))


def headline_figure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client summary's switch rates and odds ratio with 95% ranges."""
    m = _models(spark, data_dir)
    counts = _ra.metric_counts(m.signal_frame, m.adhoc_cohort)
    return _ra.headline_figure_ranges(client_headline_figures(spark, data_dir), counts, m.sources.mortgages.count())


# profiling


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = _models(spark, data_dir).sources
    return {"mortgages": s.mortgages, "applicants": s.applicants, "consumer_events": s.events}


def _alias_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pf.alias_counts(_models(spark, data_dir).sources.events)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, column and non-null counts of the three raw tables, aliases repaired."""
    tables = _raw_tables(spark, data_dir)
    ev = tables["consumer_events"]
    tables["consumer_events"] = ev.withColumn("event_alias", _repair(ev["event_alias"]))
    return _pf.table_profile(tables)


def portfolio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw state, type and lender value."""
    return _pf.portfolio_counts(_models(spark, data_dir).sources.mortgages)


def expiry_year_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages by expiry year and state, zero-filled."""
    return _pf.expiry_year_by_state(_models(spark, data_dir).sources.mortgages)


def event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per repaired alias, funnel stages first."""
    return _pf.event_volume(_alias_counts(spark, data_dir))


def monthly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled events by calendar month and repaired alias."""
    return _pf.monthly_event_volume(_alias_counts(spark, data_dir))


def bridge_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages per consumer and consumers per mortgage distributions."""
    return _pf.bridge_cardinality(_models(spark, data_dir).sources.applicants)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and percents of source columns holding nulls."""
    return _pf.null_profile(_raw_tables(spark, data_dir))


def null_rate_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without a mortgage id, per repaired alias."""
    return _pf.null_rate_by_event_type(_alias_counts(spark, data_dir))


# data quality


def dq_open_with_closed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open mortgages carrying a close date."""
    return _q.dq_open_with_closed_date(_models(spark, data_dir).sources.mortgages)


def dq_engagement_no_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events without a mortgage id, per alias."""
    return _q.dq_engagement_no_mortgage(_alias_counts(spark, data_dir))


def dq_mortgages_without_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages no applicant row refers to."""
    s = _models(spark, data_dir).sources
    return _q.dq_mortgages_without_consumer(s.mortgages, s.applicants)


def dq_closed_before_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages closed strictly before expiry."""
    return _q.dq_closed_before_expiry(_models(spark, data_dir).sources.mortgages)


def dq_alias_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hyphenated aliases with counts."""
    return _q.dq_alias_format(_alias_counts(spark, data_dir))


def dq_multi_mortgage_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers linked to several mortgages."""
    return _q.dq_multi_mortgage_consumers(_models(spark, data_dir).sources.applicants)


def dq_orphan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan links and their consumers' unattributable engagement."""
    s = _models(spark, data_dir).sources
    return _q.dq_orphan_impact(s.mortgages, s.applicants, s.events)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated values of the five declared key columns."""
    return _q.unique_checks(_models(spark, data_dir).model)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null rows of the fourteen declared not-null columns."""
    return _q.not_null_checks(_models(spark, data_dir).model)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage states outside open, switched and redeemed."""
    return _q.accepted_state_checks(_models(spark, data_dir).model)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge and event mortgage ids missing from the mortgages."""
    return _q.relationship_checks(_models(spark, data_dir).model)


def check_no_engagement_before_first_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement dated before the first email of a mortgage it is attributed to."""
    m = _models(spark, data_dir)
    return _q.check_no_engagement_before_first_email(m.stg_events, m.stg_applicants, m.mortgage_cohorts)


def check_single_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages in more than one cohort month."""
    return _q.check_single_cohort(_models(spark, data_dir).mortgage_cohorts)


def switch_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic regression of switching on intent and funnel flags over the cohort."""
    return _reg.switch_logistic_regression(_models(spark, data_dir).signal_base)


def outreach_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lender's open emailed mortgages, the likeliest to switch first."""
    return _pr.outreach_priorities(_models(spark, data_dir).signal_frame)


def rule_set_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages whose cohort, engagement or intent depends on which of the three rule sets is used."""
    m = _models(spark, data_dir)
    return _rs.rule_set_differences(m.stg_mortgages, m.stg_applicants, m.stg_events, m.activity)


def client_headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the client summary, each read from its defining table."""
    m = _models(spark, data_dir)
    # Eight figures read five tables derived from the per-mortgage frame; it is computed once.
    shared_dir(spark)
    frame = m.signal_frame.checkpoint()
    base = _sg.signal_base_view(frame)
    return _sg.client_headline_figures(
        _sg.universe_waterfall(base, m.sources.events),
        _sg.intent_switch_rate(base),
        _sg.intent_odds_ratio(base),
        _sg.timing_outcome_rates(_sg.engagement_timing_flags(frame)),
        m.lender_outcomes,
    )


# jobs that write their results under the shared checkpoint folder
def _out(spark: SparkSession, name: str) -> str:
    return shared_dir(spark, "cohortscope", name)


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish the three raw sources with declared schemas; rows read per source."""
    return _build.seed_load(spark, data_dir)


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the nine layered models; rows per published model."""
    return _build.model_build(spark, data_dir, _out(spark, "models"))


def publish_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged event log partitioned by event month; rows per partition."""
    return _build.publish_staged_events(spark, data_dir, _out(spark, "stg_events_by_month"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the checked models and evaluate all 25 data checks."""
    return _build.quality_report(spark, data_dir, _out(spark, "quality_models"))


def signal_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole signals analysis, writing every table; rows per table."""
    return _build.signal_notebook(spark, data_dir, _out(spark, "signal_notebook"))
