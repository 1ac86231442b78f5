"""Structured Streaming jobs over the event log.

Each job reads a landing folder of event files (one or more Parquet files per arrival) with the
declared raw schema, processes them in micro-batches, and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or repeating rows.
``run_until_caught_up`` drains what has arrived and stops (``availableNow``), which is how a
scheduled job runs; the same queries run continuously with a processing-time trigger.

Aggregating jobs add each batch's reduced rows to a table and reduce them per key when it is read. There is
no watermark: late rows of any lateness still count in the month they happened, or still lower a
mortgage's first email date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortscope.functions import month_start, repair_alias
from cohortscope.operators.cohorts import first_email
from cohortscope.operators.staging import STAGED_EVENTS_SCHEMA, stg_events
from cohortscope.session import shared_dir
from cohortscope.sources import EVENTS_SCHEMA
from cohortscope.streaming.tables import put_batch, read_batches

STAGED_COLUMNS = (
    "event_id",
    "consumer_id",
    "mortgage_id",
    "event_date",
    "event_alias",
    "event_category",
    "dq_engagement_no_mortgage",
)
RAW_COLUMNS = tuple(f.name for f in EVENTS_SCHEMA.fields)


def read_event_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw event log as a stream of Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stg_events(
    spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Stage arriving events and append them to a Parquet table; return the table.

    The file sink records committed files in its own log, so the table equals the batch staging
    of every event read, each exactly once, even across restarts.
    """
    staged = stg_events(read_event_stream(spark, landing_dir, files_per_batch))
    query = (
        staged.writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema(STAGED_EVENTS_SCHEMA).parquet(target_dir).select(*STAGED_COLUMNS)


def quarantine_reason() -> F.Column:
    """Why an event cannot be staged: a null alias first, then a null timestamp; null if valid."""
    return F.when(F.col("event_alias").isNull(), F.lit("null_alias")).when(
        F.col("event_created_date").isNull(), F.lit("null_timestamp")
    )


def stream_event_validation(
    spark: SparkSession,
    landing_dir: str,
    quarantine_dir: str,
    staged_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Split arriving events into a quarantine table (with a reason) and the staged table.

    Each micro-batch writes its rows into a partition named after the batch id with dynamic
    overwrite, so a replayed batch replaces its own output instead of duplicating it. Returns the
    quarantine table.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason()).withColumn("batch_id", F.lit(batch_id))
        tagged.persist()
        try:
            bad = tagged.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason", "batch_id")
            good = stg_events(tagged.filter(F.col("reason").isNull())).withColumn("batch_id", F.lit(batch_id))
            for df, path in ((bad, quarantine_dir), (good.select(*STAGED_COLUMNS, "batch_id"), staged_dir)):
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        finally:
            tagged.unpersist()

    query = (
        read_event_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    quarantine_schema = T.StructType(
        [*EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(quarantine_schema).parquet(quarantine_dir).select(*RAW_COLUMNS, "reason")


def run_on_events(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, on_batch: Callable[[DataFrame, int], None], files_per_batch: int | None
) -> None:
    """Hand each batch of newly landed events to ``on_batch``, from where the last run stopped."""
    shared_dir(spark)
    events = read_event_stream(spark, landing_dir, files_per_batch)
    run_until_caught_up(events.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def stream_first_email(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep each mortgage's first email date current as event files land; return it with the cohort month.

    Each batch adds the first email of every mortgage it mentions, and a mortgage's earliest one counts.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        put_batch(first_email(stg_events(batch)).select("mortgage_id", "first_email_date"), table_dir, batch_id)

    run_on_events(spark, landing_dir, checkpoint_dir, add, files_per_batch)
    firsts = read_batches(spark, table_dir, "mortgage_id long, first_email_date date").groupBy("mortgage_id").agg(F.min("first_email_date").alias("first_email_date"))
    return firsts.withColumn("cohort_month", month_start(F.col("first_email_date")))


def stream_monthly_event_volume(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Keep event counts per month and repaired alias current as event files land; return them.

    Rows count in the month they happened, however late they arrive. Each batch adds its own counts.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        months = batch.select(month_start(F.col("event_created_date")).alias("event_month"), repair_alias(F.col("event_alias")).alias("event_alias"))
        known = months.filter(F.col("event_month").isNotNull() & F.col("event_alias").isNotNull())
        put_batch(known.groupBy("event_month", "event_alias").agg(F.count(F.lit(1)).alias("event_count")), table_dir, batch_id)

    run_on_events(spark, landing_dir, checkpoint_dir, add, files_per_batch)
    counts = read_batches(spark, table_dir, "event_month date, event_alias string, event_count long")
    return counts.groupBy("event_month", "event_alias").agg(F.sum("event_count").alias("event_count"))
