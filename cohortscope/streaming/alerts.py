"""Follow-up alerts: each open mortgage of a consumer who shows intent, as soon as the event arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators.cohorts import links
from cohortscope.operators.staging import stg_applicants, stg_events, stg_mortgages
from cohortscope.sources import Sources
from cohortscope.streaming.events import read_event_stream, run_until_caught_up

ALERT_SCHEMA = "event_id long, mortgage_id long, consumer_id long, event_date date, lender string, expiry_date date"


def open_links(mortgages: DataFrame, applicants: DataFrame) -> DataFrame:
    """Each consumer's open mortgages once, with lender and expiry date; a repeated mortgage id counts once."""
    details = F.min(F.struct("lender", "expiry_date")).alias("details")
    still_open = mortgages.where("mortgage_state = 'open'").groupBy("mortgage_id").agg(details)
    return links(applicants).distinct().join(still_open, "mortgage_id").select("consumer_id", "mortgage_id", "details.*")


def stream_intent_alerts(
    spark: SparkSession,
    sources: Sources,
    landing_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Append an alert for every open mortgage of each intent event's consumer; return the table.

    ``sources`` supplies the whole mortgages and applicants tables; its event table is not read.
    Events already seen are kept as state without a watermark, so a copy that arrives much later
    raises nothing. The file sink commits each batch once, also after a stop.
    """
    key = ["event_id", "consumer_id", "event_date"]
    staged = stg_events(read_event_stream(spark, landing_dir, files_per_batch))
    shown = (F.col("event_alias") == "intent") & F.col("consumer_id").isNotNull() & F.col("event_date").isNotNull()
    intents = staged.where(shown).select(*key).dropDuplicates(key)
    alerts = intents.join(open_links(stg_mortgages(sources.mortgages), stg_applicants(sources.applicants)), "consumer_id")
    columns = spark.createDataFrame([], ALERT_SCHEMA).columns
    query = (
        alerts.select(*columns)
        .writeStream.format("parquet")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.schema(ALERT_SCHEMA).parquet(target_dir)
