"""Visits: runs of a person's activity without a pause of half an hour, kept current as events arrive.

Visits are kept as parts that lie within one day. A batch only recomputes the days of the people it mentions, and
even the busiest person has few parts a day to join when the visits are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import repair_alias
from cohortscope.operators.staging import event_category
from cohortscope.streaming.events import run_on_events
from cohortscope.streaming.tables import BATCH, put_batch, read_batches

ACTIVITY_SCHEMA = "consumer_id long, day date, time timestamp_ntz, event_id long"
PARTS_SCHEMA = "consumer_id long, day date, visit_start timestamp_ntz, visit_end timestamp_ntz, events long"


def runs(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Number the runs of rows with the same ``keys`` in which each starts less than 30 minutes after the one before ended."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    pause = F.col(start) >= F.lag(end).over(in_order) + F.expr("INTERVAL 30 MINUTES")
    numbered = rows.withColumn("pause", F.coalesce(pause, F.lit(False)).cast("int"))
    return numbered.withColumn("run", F.sum("pause").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("pause")


def daily_parts(activity: DataFrame) -> DataFrame:
    """The parts of visits within each day."""
    numbered = runs(activity, ["consumer_id", "day"], "time", "time").groupBy("consumer_id", "day", "run")
    return numbered.agg(F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.count_distinct("event_id").alias("events")).drop("run")


def joined_visits(parts: DataFrame, activity: DataFrame) -> DataFrame:
    """Whole visits from their daily parts; those that go on past midnight are counted anew, as an event id may be in two parts."""
    whole = runs(parts, ["consumer_id"], "visit_start", "visit_end").groupBy("consumer_id", "run").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"), F.count(F.lit(1)).alias("parts")
    )
    long_ones = whole.where("parts > 1").select("consumer_id", "visit_start", "visit_end", F.explode(F.expr("sequence(to_date(visit_start), to_date(visit_end))")).alias("day"))
    within = F.col("time").between(F.col("visit_start"), F.col("visit_end"))
    recounted = activity.join(long_ones, ["consumer_id", "day"]).where(within).groupBy("consumer_id", "visit_start").agg(F.count_distinct("event_id").alias("counted"))
    visits = whole.join(recounted, ["consumer_id", "visit_start"], "left")
    return visits.select("consumer_id", "visit_start", "visit_end", F.coalesce("counted", "events").alias("events"))


def stream_visits(spark: SparkSession, landing_dir: str, work_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Group each consumer's engagement into visits as event files land; return the visits.

    An event however late can extend a visit, open one or join two. Repeated deliveries change nothing.
    """
    activity_dir, parts_dir = f"{work_dir}/activity", f"{work_dir}/parts"

    def engaged(batch: DataFrame) -> DataFrame:
        category: Column = event_category(repair_alias(F.col("event_alias")))
        time = F.col("event_created_date")
        known = (category == config.CATEGORY_ENGAGEMENT) & F.col("event_consumer_id").isNotNull() & time.isNotNull()
        return batch.where(known).select(F.col("event_consumer_id").alias("consumer_id"), time.cast("date").alias("day"), time.alias("time"), "event_id").distinct()

    def add(batch: DataFrame, batch_id: int) -> None:
        put_batch(engaged(batch), activity_dir, batch_id)
        activity = read_batches(spark, activity_dir, ACTIVITY_SCHEMA)
        days = activity.where(F.col(BATCH) == batch_id).select("consumer_id", "day").distinct()
        put_batch(daily_parts(activity.join(days, ["consumer_id", "day"], "left_semi")), parts_dir, batch_id)

    run_on_events(spark, landing_dir, f"{work_dir}/checkpoint", add, files_per_batch)
    parts = read_batches(spark, parts_dir, PARTS_SCHEMA)
    latest = parts.groupBy("consumer_id", "day").agg(F.max(BATCH).alias(BATCH))
    return joined_visits(parts.join(latest, ["consumer_id", "day", BATCH], "left_semi"), read_batches(spark, activity_dir, ACTIVITY_SCHEMA))
