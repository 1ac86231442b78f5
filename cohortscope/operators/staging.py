"""Staging: rename, type and flag the raw sources. One output row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope import config
from cohortscope.functions import repair_alias


# Columns and types of staged events, for reading staged tables back.
STAGED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("consumer_id", T.LongType()),
        T.StructField("mortgage_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_alias", T.StringType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("dq_engagement_no_mortgage", T.BooleanType()),
    ]
)


def stg_mortgages(raw: DataFrame) -> DataFrame:
    """Rename the lender column and flag open mortgages that carry a close date.

    ``dq_open_with_closed_date`` compares the state exactly ('Open' and 'open ' do not count) and
    is never null.
    """
    state = F.col("mortgage_state")
    closed = F.col("mortgage_closed_date").cast("date")
    return raw.select(
        F.col("mortgage_id"),
        F.col("firm_alias").alias("lender"),
        F.col("mortgage_type"),
        state,
        F.col("mortgage_expiry_date").cast("date").alias("expiry_date"),
        closed.alias("closed_date"),
        F.coalesce((state == "open") & closed.isNotNull(), F.lit(False)).alias("dq_open_with_closed_date"),
    )


def stg_applicants(raw: DataFrame) -> DataFrame:
    """Rename the bridge's foreign keys. Duplicates, nulls and orphans all stay."""
    return raw.select(
        F.col("applicant_id"),
        F.col("applicant_mortgage_id").alias("mortgage_id"),
        F.col("applicant_consumer_id").alias("consumer_id"),
    )


def event_category(alias: Column) -> Column:
    """'communication' for the anchor, 'engagement' for the five engagement aliases, else 'unknown'."""
    return (
        F.when(alias == config.ANCHOR_ALIAS, F.lit(config.CATEGORY_COMMUNICATION))
        .when(alias.isin(*config.ENGAGEMENT_ALIASES), F.lit(config.CATEGORY_ENGAGEMENT))
        .otherwise(F.lit(config.CATEGORY_UNKNOWN))
    )


def stg_events(raw: DataFrame, lowercase: bool = False) -> DataFrame:
    """Stage the event log.

    Keys are renamed, the timestamp is reduced to its calendar date, hyphens in the alias become
    underscores (case kept unless ``lowercase``), each event gets a category, and
    ``dq_engagement_no_mortgage`` marks any non-null alias other than the anchor that carries no
    mortgage id. Re-delivered copies stay as separate rows.
    """
    alias = repair_alias(F.col("event_alias"), lowercase=lowercase)
    staged = raw.select(
        F.col("event_id"),
        F.col("event_consumer_id").alias("consumer_id"),
        F.col("event_mortgage_id").alias("mortgage_id"),
        F.col("event_created_date").cast("date").alias("event_date"),
        alias.alias("event_alias"),
    )
    a = F.col("event_alias")
    return staged.select(
        "*",
        event_category(a).alias("event_category"),
        F.coalesce(
            a.isNotNull() & (a != config.ANCHOR_ALIAS) & F.col("mortgage_id").isNull(), F.lit(False)
        ).alias("dq_engagement_no_mortgage"),
    )
