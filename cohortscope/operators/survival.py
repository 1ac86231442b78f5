"""How long emailed mortgages stay with their product, with those still open counted for as long as they were watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.operators.cohorts import cohort_only
from cohortscope.operators.history import dated_changes


def watched_days(cohorts: DataFrame, changes: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each cohort mortgage's days from the first email to the end of its watch, and whether it ended by a switch.

    The last change up to ``as_of`` decides: a switch ends the watch on its day, an open mortgage is watched
    until ``as_of``, and any other state ends the watch without a switch. Watches that end before the first
    email are left out.
    """
    today = F.lit(as_of).cast("date")
    last = dated_changes(changes.filter(F.col("changed_date") <= today)).groupBy("mortgage_id").agg(F.max(F.struct("changed_date", "state")).alias("last"))
    still_open = F.col("last").isNull() | F.col("last.state").eqNullSafe(F.lit("open"))
    end = F.when(still_open, today).otherwise(F.col("last.changed_date"))
    watched = cohort_only(cohorts).join(last, "mortgage_id", "left")
    day = F.datediff(end, "first_email_date").alias("day")
    return watched.select("lender", day, F.col("last.state").eqNullSafe(F.lit("switched")).alias("has_switched")).filter(F.col("day") >= 0)


def time_to_switch_curve(cohorts: DataFrame, changes: DataFrame, as_of: dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier curve per lender: the share of emailed mortgages not yet switched, by days since the first email.

    Mortgages are counted per lender and day first, so the running totals go over at most one row a day.
    """
    days = watched_days(cohorts, changes, as_of).groupBy("lender", "day").agg(F.count(F.lit(1)).alias("ended"), F.count_if("has_switched").alias("switched"))
    later, earlier = Window.partitionBy("lender").orderBy(F.desc("day")), Window.partitionBy("lender").orderBy("day")
    steps = days.withColumn("at_risk", F.sum("ended").over(later)).filter(F.col("switched") > 0)
    staying = F.product(1 - F.col("switched") / F.col("at_risk")).over(earlier)
    return steps.select("lender", "day", "at_risk", "switched", staying.alias("survival"))
