"""Whose mortgage an event counts for: the last-emailed one only, and how far shared consumers multiply events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import month_start, repair_alias
from cohortscope.operators.cohorts import cohort_only, links, window_months
from cohortscope.operators.staging import event_category


def last_email_attribution(events: DataFrame, applicants: DataFrame, mortgages: DataFrame) -> DataFrame:
    """Credit each engagement event to the one mortgage that its consumer was last emailed about.

    ``events`` is the raw log, as the order of emails and events within a day matters. Every
    consumer linked to an existing mortgage counts as emailed about it, whoever got the email. Of
    emails at the same time the lowest mortgage id wins. Events without an earlier email, a
    consumer or a time keep nulls.

    A consumer's last email of each earlier day is found on one row per consumer and day. The
    events themselves are ordered within a day only, so a busy consumer spreads over its days.
    """
    log = events.select(
        "event_id",
        F.col("event_consumer_id").alias("consumer_id"),
        F.col("event_mortgage_id").alias("mortgage_id"),
        F.col("event_created_date").alias("at"),
        repair_alias(F.col("event_alias")).alias("event_alias"),
    ).withColumn("event_date", F.col("at").cast("date"))
    engagement = log.filter(event_category(F.col("event_alias")) == config.CATEGORY_ENGAGEMENT).drop("mortgage_id")
    traceable = F.col("consumer_id").isNotNull() & F.col("at").isNotNull()

    linked = links(applicants).join(mortgages.select("mortgage_id"), "mortgage_id", "left_semi").distinct()
    emails = log.filter((F.col("event_alias") == config.ANCHOR_ALIAS) & F.col("at").isNotNull()).select("mortgage_id", "at", "event_date")
    # the largest of these is the latest email, and of equally late ones that with the lowest mortgage id
    email = F.struct(F.col("at").alias("sent"), (-F.col("mortgage_id")).alias("minus_id"))
    received = emails.join(linked, "mortgage_id").select("consumer_id", "at", "event_date", email.alias("email"))

    timeline = engagement.filter(traceable).withColumn("is_event", F.lit(True)).unionByName(received, allowMissingColumns=True)
    before = Window.partitionBy("consumer_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = timeline.groupBy("consumer_id", "event_date").agg(F.max("email").alias("email"))
    earlier = days.select("consumer_id", "event_date", F.max("email").over(before).alias("earlier"))
    so_far = Window.partitionBy("consumer_id", "event_date").orderBy("at")  # up to and including equal times
    last = F.coalesce(F.max("email").over(so_far), F.col("earlier"))
    credited = timeline.join(earlier, ["consumer_id", "event_date"]).withColumn("last", last).filter("is_event")
    everything = credited.unionByName(engagement.filter(~traceable), allowMissingColumns=True)
    sent_on = F.col("last.sent").cast("date")
    return everything.select(
        "event_id",
        "consumer_id",
        "event_alias",
        "event_date",
        (-F.col("last.minus_id")).alias("mortgage_id"),
        sent_on.alias("email_date"),
        F.datediff("event_date", sent_on).alias("days_since_email"),
    )


def skewed_consumer_report(
    events: DataFrame, applicants: DataFrame, cohorts: DataFrame, window: tuple[int, int] = config.DEFAULT_WINDOW
) -> DataFrame:
    """Per consumer: events, linked mortgages, and rows that attribution makes of the events.

    ``events`` and ``applicants`` are staged. The attributed rows are counted, not built: a
    consumer's engagement events of a month times the linked mortgages whose window holds it.
    """
    known = F.col("consumer_id").isNotNull()
    monthly = (
        events.filter(known)
        .groupBy("consumer_id", month_start(F.col("event_date")).alias("event_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_category") == config.CATEGORY_ENGAGEMENT).alias("engaged"))
    )
    cohort_links = links(applicants).join(cohort_only(cohorts).select("mortgage_id", "cohort_month"), "mortgage_id")
    credits = window_months(cohort_links, window).groupBy("consumer_id", "event_month").agg(F.count(F.lit(1)).alias("credits"))
    active = monthly.join(credits, ["consumer_id", "event_month"], "left").select(
        "consumer_id",
        F.col("n").alias("event_count"),
        F.lit(0).cast("long").alias("linked_mortgages"),
        (F.col("engaged") * F.coalesce("credits", F.lit(0))).alias("credited_rows"),
    )
    holders = applicants.filter(known).groupBy("consumer_id").agg(F.count_distinct("mortgage_id").alias("linked_mortgages"))
    nothing = F.lit(0).cast("long")
    parts = active.unionByName(holders.withColumns({"event_count": nothing, "credited_rows": nothing}))
    totals = parts.groupBy("consumer_id").agg(*[F.sum(c).alias(c) for c in ("event_count", "linked_mortgages", "credited_rows")])
    return totals.withColumn("multi_mortgage", F.col("linked_mortgages") >= 2)
