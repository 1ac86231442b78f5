"""Whom the email programme reaches, when it should, and how its cohorts turn out over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import month_index, pct, pct_half_up
from cohortscope.operators.cohorts import cohort_only


def email_reach_profile(cohorts: DataFrame, applicants: DataFrame) -> DataFrame:
    """Emailed share of the book by raw lender, raw product type and whether an applicant is on file.

    ``cohorts`` holds every mortgage with its first email, ``applicants`` the staged links.
    """
    on_file = applicants.filter(F.col("mortgage_id").isNotNull()).select("mortgage_id").distinct().withColumn("on_file", F.lit(True))
    return (
        cohorts.join(on_file, "mortgage_id", "left")
        .groupBy("lender", "mortgage_type", F.coalesce("on_file", F.lit(False)).alias("has_applicant"))
        .agg(F.count(F.lit(1)).alias("total_mortgages"), F.count("first_email_date").alias("emailed_mortgages"))
        .withColumn("emailed_pct", pct_half_up(F.col("emailed_mortgages"), F.col("total_mortgages")))
    )


def expiry_timing_outcomes(base: DataFrame) -> DataFrame:
    """Intent and outcomes of emailed mortgages by calendar months from the first email to the deal's end.

    Negative when the deal had ended before; mortgages without an expiry date are a group of their own.
    """
    state = F.col("mortgage_state")
    totals = (
        base.filter(F.col("in_cohort") == 1)
        .groupBy((month_index(F.col("expiry_date"), F.col("first_email_date")) - 1).cast("int").alias("months_to_expiry"))
        .agg(
            F.count(F.lit(1)).alias("total_mortgages"),
            F.count_if(F.col("had_intent") == 1).alias("total_intent"),
            *[F.count_if(state == s).alias(f"total_{s}") for s in ("switched", "redeemed", "open")],
        )
    )
    rates = {"intent_rate": "total_intent", "switch_rate": "total_switched", "redemption_rate": "total_redeemed"}
    return totals.withColumns({rate: pct(F.col(n), F.col("total_mortgages")) for rate, n in rates.items()})


def lender_cohort_switch_trend(cohorts: DataFrame, changes: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Outcome shares of each lender's cohorts at every month end from the first email on, and at ``as_of``.

    States come from the log of ``changes``: the latest change up to a date counts, and before any
    the mortgage is open. Pending mortgages are open ones whose deal has not ended by then. The log
    is first reduced to the last change of each mortgage and month, so a mortgage never brings more
    rows than there are months.
    """
    today = F.lit(as_of).cast("date")
    counted_from = F.least(F.last_day("changed_date"), today).alias("date")
    history = (
        changes.filter(F.col("changed_mortgage_id").isNotNull() & (F.col("changed_date") <= today))
        .groupBy(F.col("changed_mortgage_id").alias("mortgage_id"), counted_from)
        .agg(F.max(F.struct("changed_date", "change_id", "new_state")).alias("last"))
        .groupBy("mortgage_id")
        .agg(F.collect_list(F.struct("date", F.col("last.new_state").alias("state"))).alias("history"))
    )
    months = F.sequence("cohort_month", F.trunc(today, "month"), F.expr("INTERVAL 1 MONTH"))
    dated = (
        cohort_only(cohorts)
        .filter(F.col("cohort_month") <= today)
        .join(history, "mortgage_id", "left")
        .select("lender", "cohort_month", "expiry_date", "history", F.explode(months).alias("month"))
        .withColumn("as_of_date", F.least(F.last_day("month"), today))
    )
    latest = F.array_max(F.filter("history", lambda change: change["date"] <= F.col("as_of_date")))
    dated = dated.withColumn("latest", latest).withColumn("state", F.when(F.col("latest").isNull(), "open").otherwise(F.col("latest.state")))
    running = F.col("expiry_date").isNull() | (F.col("expiry_date") > F.col("as_of_date"))
    totals = dated.groupBy("lender", "cohort_month", "as_of_date").agg(
        F.count(F.lit(1)).alias("total_mortgages"),
        *[F.count_if(F.col("state") == s).alias(f"total_{s}") for s in ("switched", "redeemed", "open")],
        F.count_if((F.col("state") == "open") & running).alias("total_pending"),
    )
    rates = {"switch_rate": "switched", "redemption_rate": "redeemed", "open_rate": "open", "pending_rate": "pending"}
    counts = ["total_mortgages", *(f"total_{s}" for s in rates.values())]
    since = month_index(F.col("as_of_date"), F.col("cohort_month")).cast("int").alias("months_since_start")
    return totals.select("lender", "cohort_month", "as_of_date", since, *counts).withColumns(
        {rate: pct_half_up(F.col(f"total_{s}"), F.col("total_mortgages")) for rate, s in rates.items()}
    )
