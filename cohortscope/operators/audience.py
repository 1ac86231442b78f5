"""How many different people are active over any period, from one small summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope import config

#: Sketches of 2^14 registers: a standard error of 0.8%, in at most about 16 KB a day.
SKETCH_SIZE = 14


def daily_summaries(events: DataFrame) -> DataFrame:
    """One mergeable sketch of the engaged consumers per day with any, from staged events."""
    active = (F.col("event_category") == config.CATEGORY_ENGAGEMENT) & F.col("consumer_id").isNotNull() & F.col("event_date").isNotNull()
    people = F.hll_sketch_agg("consumer_id", F.lit(SKETCH_SIZE)).alias("people")
    return events.filter(active).groupBy(F.col("event_date").alias("activity_date")).agg(people)


def distinct_people(summaries: DataFrame, days: int, name: str) -> DataFrame:
    """About how many different people were active in the ``days`` days up to each date that has any."""
    reached = summaries.select(F.explode(F.sequence("activity_date", F.date_add("activity_date", days - 1))).alias("activity_date"), "people")
    return reached.groupBy("activity_date").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias(name))


def active_consumers(summaries: DataFrame) -> DataFrame:
    """People active on each date, in the week and in the four weeks that end on it, up to the last date with activity."""
    last = summaries.select(F.max("activity_date")).scalar()
    counts = distinct_people(summaries, 28, "active_28d")
    for days in (7, 1):
        counts = counts.join(distinct_people(summaries, days, f"active_{days}d"), "activity_date", "left")
    periods = [F.coalesce(f"active_{days}d", F.lit(0)).alias(f"active_{days}d") for days in (1, 7, 28)]
    return counts.filter(F.col("activity_date") <= last).select("activity_date", *periods)
