"""The layered model graph: staging -> intermediate -> marts, built lazily from the raw sources.

Each property is a DataFrame defined from the ones it reads, so asking for a mart builds one
logical plan that Catalyst optimises end to end (pruning columns down to the Parquet scans and
pushing the event filters into them). Nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortscope import config
from cohortscope.operators import cohorts as C
from cohortscope.operators import engagement as E
from cohortscope.operators import marts as M
from cohortscope.operators import signals as SG
from cohortscope.operators import staging as S
from cohortscope.operators.facts import adhoc_facts, mortgage_facts
from cohortscope.sources import Sources, read_sources

# Model name -> attribute, in dependency order.
MODEL_ORDER = (
    ("stg_mortgages", "stg_mortgages"),
    ("stg_applicants", "stg_applicants"),
    ("stg_events", "stg_events"),
    ("int_mortgage_cohorts", "mortgage_cohorts"),
    ("int_engagement_spine", "engagement_spine"),
    ("int_engagement_funnel", "engagement_funnel"),
    ("mart_cohort_engagement", "mart_cohort_engagement"),
    ("mart_cohort_summary", "mart_cohort_summary"),
    ("mart_mortgage_detail", "mart_mortgage_detail"),
)


class Models:
    """Lazily built models over one set of raw sources."""

    def __init__(self, sources: Sources, window: tuple[int, int] = config.DEFAULT_WINDOW):
        self.sources = sources
        self.window = window

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> Models:
        return cls(read_sources(spark, data_dir))

    # staging
    @cached_property
    def stg_mortgages(self) -> DataFrame:
        return S.stg_mortgages(self.sources.mortgages)

    @cached_property
    def stg_applicants(self) -> DataFrame:
        return S.stg_applicants(self.sources.applicants)

    @cached_property
    def stg_events(self) -> DataFrame:
        return S.stg_events(self.sources.events)

    # intermediate
    @cached_property
    def first_email(self) -> DataFrame:
        return C.first_email(self.stg_events)

    @cached_property
    def mortgage_cohorts(self) -> DataFrame:
        return C.mortgage_cohorts(self.stg_mortgages, self.first_email)

    @cached_property
    def cohort(self) -> DataFrame:
        return C.cohort_only(self.mortgage_cohorts)

    @cached_property
    def activity(self) -> DataFrame:
        return C.consumer_month_activity(self.stg_events)

    @cached_property
    def cohort_facts(self) -> DataFrame:
        """Facts for cohort mortgages only (the marts' universe)."""
        return mortgage_facts(self.cohort, self.stg_applicants, self.activity, self.window)

    @cached_property
    def all_facts(self) -> DataFrame:
        """Facts for every mortgage, emailed or not (the signals analysis' universe)."""
        return mortgage_facts(self.mortgage_cohorts, self.stg_applicants, self.activity, self.window)

    @cached_property
    def attributed_events(self) -> DataFrame:
        return C.attributed_events(self.stg_events, self.stg_applicants, self.mortgage_cohorts, self.window)

    @cached_property
    def first_intent(self) -> DataFrame:
        return C.first_intent(self.stg_events, self.stg_applicants)

    @cached_property
    def primary_consumer(self) -> DataFrame:
        return C.primary_consumer(self.stg_applicants)

    @cached_property
    def engagement_spine(self) -> DataFrame:
        return E.engagement_spine(self.cohort_facts)

    @cached_property
    def engagement_funnel(self) -> DataFrame:
        return E.engagement_funnel(self.cohort_facts)

    # marts
    @cached_property
    def mart_mortgage_detail(self) -> DataFrame:
        return E.mart_mortgage_detail(self.cohort_facts)

    @cached_property
    def mart_cohort_engagement(self) -> DataFrame:
        return M.mart_cohort_engagement(self.mart_mortgage_detail)

    @cached_property
    def mart_cohort_summary(self) -> DataFrame:
        return M.mart_cohort_summary(self.mart_mortgage_detail)

    # standalone report (case-blind aliases, broad engagement)
    @cached_property
    def adhoc_cohort(self) -> DataFrame:
        emails = C.first_email(self.stg_events, lowercase=config.ADHOC.lowercase_aliases)
        return C.cohort_only(C.mortgage_cohorts(self.stg_mortgages, emails))

    @cached_property
    def cohort_outcome_report(self) -> DataFrame:
        facts = adhoc_facts(self.adhoc_cohort, self.stg_applicants, self.activity, self.window)
        return M.cohort_outcome_report(facts)

    @cached_property
    def lender_outcomes(self) -> DataFrame:
        return M.lender_outcomes(self.adhoc_cohort)

    # signals analysis (every mortgage, intent at any time)
    @cached_property
    def signal_frame(self) -> DataFrame:
        """signal_base plus the month 1-3 timing flags used by the timing analysis."""
        return SG.signal_base(self.all_facts, self.primary_consumer)

    @cached_property
    def signal_base(self) -> DataFrame:
        return SG.signal_base_view(self.signal_frame)

    @cached_property
    def engagement_timing_flags(self) -> DataFrame:
        return SG.engagement_timing_flags(self.signal_frame)

    def model(self, name: str) -> DataFrame:
        """A layered model by its published name."""
        return getattr(self, dict(MODEL_ORDER)[name])

