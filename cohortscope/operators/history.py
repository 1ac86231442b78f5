"""Mortgages' states over time: periods of validity from the log of changes, and lookups at a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope import config


def dated_changes(changes: DataFrame) -> DataFrame:
    """The state that each mortgage ends a day with, for days on which its log has an entry.

    Of several entries on a day the one with the highest id counts. Entries without a mortgage or a date
    are ignored. However often a mortgage is entered, it has at most one row a day.
    """
    known = changes.filter(F.col("changed_mortgage_id").isNotNull() & F.col("changed_date").isNotNull())
    by_day = known.groupBy(F.col("changed_mortgage_id").alias("mortgage_id"), "changed_date")
    return by_day.agg(F.max(F.struct("change_id", "new_state")).alias("last")).select("mortgage_id", "changed_date", F.col("last.new_state").alias("state"))


def mortgage_state_history(mortgages: DataFrame, changes: DataFrame) -> DataFrame:
    """Periods in which a mortgage's state stays the same, without gaps or overlaps.

    Covers every id of ``mortgages`` (staged) and of the log, ids of ignored entries included. A mortgage is
    open until its first change. ``valid_from`` is a period's first day, null for the first period; ``valid_to``
    is the next period's first day, null for the current one.
    """
    ids = mortgages.select("mortgage_id").union(changes.select("changed_mortgage_id")).filter(F.col("mortgage_id").isNotNull()).distinct()
    starts = ids.select("mortgage_id", F.lit(None).cast("date").alias("changed_date"), F.lit("open").alias("state"))
    in_order = Window.partitionBy("mortgage_id").orderBy(F.asc_nulls_first("changed_date"))
    states = starts.unionByName(dated_changes(changes)).withColumn("before", F.lag(F.struct("state")).over(in_order))
    turns = states.filter(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state")))
    until = F.lead("changed_date").over(in_order)
    return turns.select("mortgage_id", "state", F.col("changed_date").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def with_state_at(rows: DataFrame, history: DataFrame, date: str) -> DataFrame:
    """``rows`` that have a ``mortgage_id`` in ``history``, each with the period that holds its ``date`` column.

    Adds ``state`` and ``valid_from``. Both sides are shuffled by mortgage, and a mortgage has few periods.
    """
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(date))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.col(date))
    return rows.join(history.select("mortgage_id", "state", "valid_from", "valid_to"), "mortgage_id").filter(began & lasts).drop("valid_to")


def emails_after_close(events: DataFrame, history: DataFrame) -> DataFrame:
    """Emails about mortgages that had switched or been redeemed by the day they were sent.

    ``events`` are staged; a repeated delivery counts once. A mortgage that was open again by then does not count.
    """
    sent = (F.col("event_alias") == config.ANCHOR_ALIAS) & F.col("mortgage_id").isNotNull() & F.col("event_date").isNotNull()
    emails = events.filter(sent).select("event_id", "mortgage_id", "consumer_id", "event_date").distinct()
    late = with_state_at(emails, history, "event_date").filter(F.col("state").isin("switched", "redeemed"))
    since = F.col("valid_from").alias("closed_since")
    return late.select("event_id", "mortgage_id", "consumer_id", "event_date", "state", since, F.datediff("event_date", "valid_from").alias("days_since_close"))


def reconcile_extracts(mortgages: DataFrame, applicants: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """Per mortgage id of any extract: where it occurs, how often, and whether its two recorded states agree.

    Takes the raw tables. Each one is counted per mortgage before they meet.
    """
    book = mortgages.filter(F.col("mortgage_id").isNotNull()).groupBy("mortgage_id").agg(F.first(F.struct("mortgage_state")).alias("recorded"))
    dated = F.when(F.col("changed_date").isNotNull(), F.struct("changed_date", "change_id", "new_state"))

    def counted(rows: DataFrame, key: str, name: str, *more) -> DataFrame:
        return rows.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("mortgage_id")).agg(F.count(F.lit(1)).alias(name), *more)

    parts = [
        counted(applicants, "applicant_mortgage_id", "applicant_rows"),
        counted(events, "event_mortgage_id", "event_rows"),
        counted(changes, "changed_mortgage_id", "change_rows", F.max(dated).alias("last")),
    ]
    met = book
    for part in parts:
        met = met.join(part, "mortgage_id", "full")
    in_book = F.col("recorded").isNotNull()
    logged = F.when(F.col("last").isNull(), F.lit("open")).otherwise(F.col("last.new_state"))
    return met.select(
        "mortgage_id", in_book.alias("in_mortgages"), *[F.coalesce(n, F.lit(0)).alias(n) for n in ("applicant_rows", "event_rows", "change_rows")],
        F.col("recorded.mortgage_state").alias("recorded_state"), logged.alias("logged_state"),
        (in_book & ~F.col("recorded.mortgage_state").eqNullSafe(logged)).alias("states_differ"),
    )
