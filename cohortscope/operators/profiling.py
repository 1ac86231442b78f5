"""Profiling of the raw tables: sizes, value frequencies, volumes and nulls.

Each profile is one aggregate pass per table followed by an unpivot of the (few) result columns,
so no profile moves raw rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import month_start, pct, repair_alias
from cohortscope.operators.ranking import global_rank
from cohortscope.session import shared_dir


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts, and each column's type and non-null count, for every table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            agg.select(rows.alias("r"), "_rows").select(
                F.lit(name).alias("table_name"),
                "r.column_name",
                "r.data_type",
                F.col("_rows").alias("row_count"),
                F.lit(len(cols)).alias("column_count"),
                "r.non_null_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def portfolio_counts(mortgages: DataFrame, columns=("mortgage_state", "mortgage_type", "firm_alias")) -> DataFrame:
    """Frequency of each raw non-null value of the given mortgage columns."""
    stacked = mortgages.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns])).alias("r")
    ).select("r.*")
    return (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("mortgage_count"))
    )


def expiry_year_by_state(mortgages: DataFrame) -> DataFrame:
    """Zero-filled counts of mortgages by expiry year and exact state; other spellings pooled."""
    state = F.col("mortgage_state")
    known = state.isin(*config.STATES)
    return (
        mortgages.filter(F.col("mortgage_expiry_date").isNotNull() & state.isNotNull())
        .groupBy(F.year("mortgage_expiry_date").alias("expiry_year"))
        .agg(*[F.count_if(state == s).alias(s) for s in config.STATES], F.count_if(~known).alias("other_states"))
    )


def alias_counts(events: DataFrame) -> DataFrame:
    """Events by raw alias, month and whether they lack a mortgage id: ``event_alias``, ``event_month``, ``no_mortgage``, ``n``.

    All profiles of the event log by alias follow from this small table. It is written once, so any
    number of them reads the log a single time.
    """
    shared_dir(events.sparkSession)  # makes sure a checkpoint folder is set
    month, no_mortgage = month_start(F.col("event_created_date")), F.col("event_mortgage_id").isNull()
    grouped = events.groupBy("event_alias", month.alias("event_month"), no_mortgage.alias("no_mortgage"))
    return grouped.agg(F.count(F.lit(1)).alias("n")).checkpoint()


def _repaired(counts: DataFrame) -> DataFrame:
    """Counts of events that have an alias, hyphens repaired."""
    return counts.filter(F.col("event_alias").isNotNull()).withColumn("event_alias", repair_alias(F.col("event_alias")))


def event_volume(counts: DataFrame) -> DataFrame:
    """Events per repaired alias from :func:`alias_counts`; funnel stages get sort order 1-6, others 7, 8, ... by code point."""
    volume = _repaired(counts).groupBy("event_alias").agg(F.sum("n").alias("event_count"))
    stage_pos = F.array_position(F.array(*[F.lit(s) for s in config.STAGES]), F.col("event_alias"))
    funnel = volume.filter(stage_pos > 0).select("event_alias", "event_count", stage_pos.cast("int").alias("sort_order"))
    others = global_rank(volume.filter(stage_pos == 0), "event_alias", "_rank").select(
        "event_alias", "event_count", (F.col("_rank") + len(config.STAGES)).cast("int").alias("sort_order")
    )
    return funnel.unionByName(others)


def monthly_event_volume(counts: DataFrame) -> DataFrame:
    """Zero-filled :func:`alias_counts` for every observed (month, repaired alias) pair; empty months are not added.

    The month list is a scalar subquery (bounded by the calendar span of the log); each alias is
    expanded over it and left-joined to the observed counts on (alias, month).
    """
    dated = _repaired(counts).filter(F.col("event_month").isNotNull())
    volume = dated.groupBy("event_month", "event_alias").agg(F.sum("n").alias("event_count"))
    months = volume.select(F.array_sort(F.collect_set("event_month"))).scalar()
    grid = volume.select("event_alias").distinct().select("event_alias", F.explode(months).alias("event_month"))
    return grid.join(volume, ["event_month", "event_alias"], "left").select(
        "event_month", "event_alias", F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count")
    )


def bridge_cardinality(applicants: DataFrame) -> DataFrame:
    """Distributions of distinct mortgages per consumer and distinct consumers per mortgage."""
    raw_m, raw_c = "applicant_mortgage_id", "applicant_consumer_id"

    def dist(key: str, other: str, label: str) -> DataFrame:
        per_key = (
            applicants.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct(F.col(other)).alias("n"))
        )
        return per_key.groupBy("n").agg(F.count(F.lit(1)).alias("group_count")).select(
            F.lit(label).alias("distribution"), F.col("n").cast("long").alias("n"), "group_count"
        )

    return dist(raw_c, raw_m, "mortgages_per_consumer").unionByName(dist(raw_m, raw_c, "consumers_per_mortgage"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and percent of every column holding at least one null."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        rows = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
        )
        parts.append(
            agg.select(rows.alias("r"), "_rows").select(
                F.lit(name).alias("table_name"),
                "r.column_name",
                "r.null_count",
                pct(F.col("r.null_count"), F.col("_rows")).alias("null_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("null_count") > 0)


def null_rate_by_event_type(counts: DataFrame) -> DataFrame:
    """Per repaired alias of :func:`alias_counts`: events without a mortgage id, total and percent."""
    return (
        _repaired(counts)
        .groupBy("event_alias")
        .agg(F.sum(F.when(F.col("no_mortgage"), F.col("n")).otherwise(0)).alias("null_count"), F.sum("n").alias("total"))
        .withColumn("pct_null", pct(F.col("null_count"), F.col("total")))
    )
