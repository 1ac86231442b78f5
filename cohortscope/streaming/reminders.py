"""Emails that nobody clicked on within a week, kept current as events arrive.

Clicks are reduced to the first and the last one per person and week. As an email can be answered for exactly
a week, these two decide: either the last click of its own week came after it, or the first click of the next
week came in time. So even the busiest person has one row a week, and emails meet clicks by equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions import repair_alias
from cohortscope.streaming.events import run_on_events
from cohortscope.streaming.tables import BATCH, put_batch, read_batches

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
EMAIL = ["event_id", "consumer_id", "mortgage_id", "sent_at"]
EMAILS_SCHEMA = "event_id long, consumer_id long, mortgage_id long, sent_at timestamp_ntz, week long, answered boolean"
CLICKS_SCHEMA = "consumer_id long, week long, first_click timestamp_ntz, last_click timestamp_ntz"


def week_of(time: Column) -> Column:
    """Number of the seven-day period that holds a time."""
    return F.floor(F.unix_micros(time.cast("timestamp")) / WEEK_MICROS)


def mark_answered(emails: DataFrame, clicks: DataFrame) -> DataFrame:
    """``emails`` with ``answered``: whether their recipient clicked later, but within seven days."""
    weeks = clicks.groupBy("consumer_id", "week").agg(F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"))
    same = weeks.select("consumer_id", "week", "last_click")
    following = weeks.select("consumer_id", (F.col("week") - 1).alias("week"), "first_click")
    met = emails.join(same, ["consumer_id", "week"], "left").join(following, ["consumer_id", "week"], "left")
    in_time = F.col("first_click") <= F.col("sent_at") + F.expr("INTERVAL 7 DAYS")
    answered = F.coalesce(F.col("last_click") > F.col("sent_at"), F.lit(False)) | F.coalesce(in_time, F.lit(False))
    return met.select(*EMAIL, "week", answered.alias("answered"))


def stream_unanswered_emails(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """List the emails that their recipient did not follow with a click within seven days; return the list.

    Each batch adds its new emails and those that its clicks may answer, however late either arrives. An email
    is on the list once it is seven days older than the latest event and while nothing has answered it.
    """
    emails_dir, clicks_dir, clock_dir = (f"{work_dir}/{name}" for name in ("emails", "clicks", "clock"))

    def add(batch: DataFrame, batch_id: int) -> None:
        time, alias = F.col("event_created_date"), repair_alias(F.col("event_alias"))
        known = batch.where(F.col("event_consumer_id").isNotNull() & time.isNotNull())
        timed = known.select("event_id", F.col("event_consumer_id").alias("consumer_id"), F.col("event_mortgage_id").alias("mortgage_id"), time.alias("sent_at"), week_of(time).alias("week"), alias.alias("alias"))
        clicked = timed.where("alias = 'email_clicked'").groupBy("consumer_id", "week")
        put_batch(clicked.agg(F.min("sent_at").alias("first_click"), F.max("sent_at").alias("last_click")), clicks_dir, batch_id)
        put_batch(batch.agg(F.max(time).alias("latest")), clock_dir, batch_id)

        clicks, emails = read_batches(spark, clicks_dir, CLICKS_SCHEMA), read_batches(spark, emails_dir, EMAILS_SCHEMA)
        new_clicks = clicks.where(F.col(BATCH) == batch_id)
        reached = new_clicks.select("consumer_id", F.explode(F.array("week", F.col("week") - 1)).alias("week"))
        earlier = emails.where((F.col(BATCH) < batch_id) & ~F.col("answered")).join(reached, ["consumer_id", "week"], "left_semi")
        touched = timed.where("alias = 'email_sent'").select(*EMAIL, "week").union(earlier.select(*EMAIL, "week")).distinct()
        put_batch(mark_answered(touched, clicks).select("event_id", "consumer_id", "mortgage_id", "sent_at", "week", "answered").checkpoint(), emails_dir, batch_id)

    run_on_events(spark, landing_dir, f"{work_dir}/checkpoint", add, files_per_batch)
    latest = read_batches(spark, clock_dir, "latest timestamp_ntz").agg(F.max("latest")).scalar()
    states = read_batches(spark, emails_dir, EMAILS_SCHEMA).groupBy(*EMAIL).agg(F.bool_or("answered").alias("answered"))
    return states.where(~F.col("answered") & (F.col("sent_at") + F.expr("INTERVAL 7 DAYS") <= latest)).select(*EMAIL)
