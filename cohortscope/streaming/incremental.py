"""Incremental maintenance of the mortgage detail mart as events arrive.

Mortgages and applicant links are read whole; the event log streams in. Two tables hold all that the
mart needs from the events seen so far, reduced batch by batch:

* ``first_email``: the earliest email per mortgage id;
* ``activity``: one row per (consumer, month) with funnel flags and the first intent date.

Each micro-batch adds its own reductions, finds the mortgages whose detail row can have changed (those
emailed in the batch, and those linked to a consumer active in it), and adds their new rows to the
``detail`` table, where a mortgage's latest row counts.

Each start of the job first does the same for mortgages that differ from last time, in their own row or in
their links, and takes out those that are gone. So a changed date, state or link shows even if no event follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.operators import cohorts as C
from cohortscope.operators.engagement import SPINE_COLUMNS, mart_mortgage_detail
from cohortscope.operators.facts import mortgage_facts
from cohortscope.operators.staging import stg_applicants, stg_events, stg_mortgages
from cohortscope.session import shared_dir
from cohortscope.sources import Sources
from cohortscope.streaming.events import run_on_events
from cohortscope.streaming.tables import BATCH, next_batch, put_batch, read_batches

DETAIL_SCHEMA = (
    "mortgage_id bigint, lender string, cohort_month date, mortgage_state string, expiry_date date, "
    "closed_date date, first_email_date date, engaged_month_1 int, engaged_month_2 int, engaged_month_3 int, "
    "engaged_m1_to_m3 int, had_intent int, reached_email_clicked int, reached_logged_in int, "
    "reached_subtopic_read int, reached_start_review int, reached_intent int, funnel_stage_label string, "
    "funnel_stage_reached int, days_to_intent int, days_to_close int, intent_before_close int"
)
FIRST_EMAIL_SCHEMA = "mortgage_id long, first_email_date date"
ACTIVITY_FLAGS = (*(f"has_{s}" for s in config.STAGES), "has_any_ci", "has_intent_ci")
ACTIVITY_SCHEMA = f"consumer_id long, event_month date, {', '.join(f'{f} byte' for f in ACTIVITY_FLAGS)}, first_intent_date date"
SOURCES_SCHEMA = "mortgage_id long, seen string"


class DetailTable:
    """The detail mart of one work folder, over the mortgages and links as they are now."""

    def __init__(self, sources: Sources, work_dir: str):
        self.spark = sources.mortgages.sparkSession
        self.mortgages, self.applicants = stg_mortgages(sources.mortgages), stg_applicants(sources.applicants)
        self.first_emails, self.activity, self.sources, self.detail = (f"{work_dir}/{t}" for t in ("first_email", "activity", "sources", "detail"))

    def rows(self, affected: DataFrame) -> DataFrame:
        """The present rows of those mortgages in ``affected`` that are in the cohort."""
        applicants = self.applicants.join(affected, "mortgage_id", "left_semi")
        emails = read_batches(self.spark, self.first_emails, FIRST_EMAIL_SCHEMA).join(affected, "mortgage_id", "left_semi")
        firsts = emails.groupBy("mortgage_id").agg(F.min("first_email_date").alias("first_email_date"))
        firsts = firsts.withColumn("cohort_month", F.trunc("first_email_date", "month"))
        active = read_batches(self.spark, self.activity, ACTIVITY_SCHEMA).join(C.links(applicants).select("consumer_id"), "consumer_id", "left_semi")
        months = active.groupBy("consumer_id", "event_month").agg(
            *[F.max(f).alias(f) for f in ACTIVITY_FLAGS], F.min("first_intent_date").alias("first_intent_date")
        )
        cohort = C.cohort_only(C.mortgage_cohorts(self.mortgages, firsts))
        return mart_mortgage_detail(mortgage_facts(cohort, applicants, months))

    def add(self, rows: DataFrame) -> None:
        """Add rows to the detail table; one with nothing but its id says that the mortgage is gone."""
        put_batch(rows.select(self.spark.createDataFrame([], DETAIL_SCHEMA).columns), self.detail, next_batch(self.spark, self.detail, DETAIL_SCHEMA))

    def refresh_changed_sources(self) -> None:
        """Refresh mortgages whose row or links are not those of the last start, and remember the present ones."""
        linked = C.links(self.applicants).groupBy("mortgage_id").agg(F.sum(F.xxhash64("consumer_id").cast("decimal(38,0)")).alias("links"))
        # as JSON with its nulls, a value that moves to another column makes a difference
        whole = F.to_json(F.struct("links", *self.mortgages.columns), {"ignoreNullFields": "false"})
        known = self.mortgages.join(linked, "mortgage_id", "left").select("mortgage_id", F.md5(whole).alias("seen"))
        start = next_batch(self.spark, self.sources, SOURCES_SCHEMA)
        if start:  # at the first start no events were read yet, so there are no rows to refresh
            before = read_batches(self.spark, self.sources, SOURCES_SCHEMA).where(F.col(BATCH) == start - 1).drop(BATCH)
            both = known.withColumn("times", F.lit(1)).union(before.withColumn("times", F.lit(-1)))
            differ = both.groupBy("mortgage_id", "seen").agg(F.sum("times").alias("times")).where("times <> 0")
            changed = differ.select("mortgage_id").distinct().checkpoint()
            self.add(changed.join(self.rows(changed), "mortgage_id", "left"))
        put_batch(known, self.sources, start)

    def apply_events(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch of raw events to the reduced tables and refresh the mortgages it affects.

        Events bring mortgages into the cohort but take none out, so only rows of the cohort are added.
        """
        staged = stg_events(batch)
        put_batch(C.first_email(staged).select("mortgage_id", "first_email_date"), self.first_emails, batch_id)
        put_batch(C.consumer_month_activity(staged), self.activity, batch_id)
        emailed, active = (
            read_batches(self.spark, path, schema).where(F.col(BATCH) == batch_id)
            for path, schema in ((self.first_emails, FIRST_EMAIL_SCHEMA), (self.activity, ACTIVITY_SCHEMA))
        )
        linked = C.links(self.applicants).join(active.select("consumer_id"), "consumer_id", "left_semi")
        self.add(self.rows(emailed.select("mortgage_id").union(linked.select("mortgage_id")).distinct().checkpoint()))

    def read(self) -> DataFrame:
        """The latest row of each mortgage that is in the cohort."""
        rows = read_batches(self.spark, self.detail, DETAIL_SCHEMA)
        columns = [c for c in rows.columns if c not in ("mortgage_id", BATCH)]
        latest = rows.groupBy("mortgage_id").agg(F.max_by(F.struct(*columns), BATCH).alias("row"))
        return latest.select("mortgage_id", "row.*").where(F.col("first_email_date").isNotNull())


def incremental_mortgage_detail(
    spark: SparkSession, sources: Sources, landing_dir: str, work_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep the detail mart under ``work_dir`` current as event files land; return it.

    ``sources`` supplies the whole mortgages and applicants tables; its event table is not read.
    """
    shared_dir(spark)
    table = DetailTable(sources, work_dir)
    table.refresh_changed_sources()
    run_on_events(spark, landing_dir, f"{work_dir}/checkpoint", table.apply_events, files_per_batch)
    return table.read()


def stream_engagement_spine(
    spark: SparkSession, sources: Sources, landing_dir: str, work_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep the month 1-3 engagement flags of every cohort mortgage current as event files land; return them.

    The flags are columns of the incrementally kept detail mart, so late emails and events, repeated
    rows and new links have the same effect on both.
    """
    return incremental_mortgage_detail(spark, sources, landing_dir, work_dir, files_per_batch).select(*SPINE_COLUMNS)
