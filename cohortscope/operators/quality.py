"""Data-quality measures and declared checks.

Measures (``dq_*``) quantify known conditions of the raw data. Checks (``check_*``) return the
violating values or rows and pass when they return nothing. :func:`quality_report` evaluates every
declared and described check as one table of failure counts.

Totals that decorate every row (a violation count, a share of all rows) are scalar subqueries:
Spark evaluates each once and uses the value as a constant, so no row-level cross join is formed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import pct, repair_alias


def _count(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery."""
    return df.select(F.count(F.lit(1))).scalar()


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# measures on the raw tables
def dq_open_with_closed_date(mortgages: DataFrame) -> DataFrame:
    """Open mortgages (exact state) that carry a close date, with their count and share of the book."""
    hits = mortgages.filter((F.col("mortgage_state") == "open") & F.col("mortgage_closed_date").isNotNull())
    n = _count(hits)
    return hits.select(
        "mortgage_id",
        "firm_alias",
        "mortgage_state",
        "mortgage_closed_date",
        n.alias("violation_count"),
        pct(n, _count(mortgages)).alias("pct_of_mortgages"),
    )


def _events(counts: DataFrame) -> Column:
    """All events behind rows of alias counts, as a scalar subquery."""
    return counts.select(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()


def dq_engagement_no_mortgage(counts: DataFrame) -> DataFrame:
    """Events of the five engagement aliases (hyphen-repaired, exact case) that carry no mortgage id.

    ``counts`` comes from :func:`cohortscope.operators.profiling.alias_counts`.
    """
    alias = repair_alias(F.col("event_alias"))
    hits = counts.filter(alias.isin(*config.ENGAGEMENT_ALIASES) & F.col("no_mortgage"))
    total = _events(hits)
    return (
        hits.groupBy(alias.alias("event_alias"))
        .agg(F.sum("n").alias("alias_count"))
        .select(
            "event_alias",
            "alias_count",
            total.alias("total_count"),
            pct(total, _events(counts)).alias("pct_of_events"),
        )
    )


def dq_mortgages_without_consumer(mortgages: DataFrame, applicants: DataFrame) -> DataFrame:
    """Mortgages that no applicant row refers to, and their share of the book."""
    referenced = applicants.select(F.col("applicant_mortgage_id").alias("mortgage_id")).filter(
        F.col("mortgage_id").isNotNull()
    )
    missing = mortgages.join(referenced, "mortgage_id", "left_anti")
    counts = missing.agg(F.count(F.lit(1)).alias("mortgages_without_consumer"))
    return counts.select(
        "mortgages_without_consumer",
        pct(F.col("mortgages_without_consumer"), _count(mortgages)).alias("pct_of_mortgages"),
    )


def dq_closed_before_expiry(mortgages: DataFrame) -> DataFrame:
    """Mortgages closed strictly before their expiry date; state plays no part."""
    return mortgages.agg(
        F.count_if(F.col("mortgage_closed_date") < F.col("mortgage_expiry_date")).alias("closed_before_expiry")
    )


def dq_alias_format(counts: DataFrame) -> DataFrame:
    """Raw aliases containing an ASCII hyphen, with their counts and total (case-sensitive).

    ``counts`` comes from :func:`cohortscope.operators.profiling.alias_counts`.
    """
    hits = counts.filter(F.col("event_alias").contains("-"))
    return (
        hits.groupBy("event_alias")
        .agg(F.sum("n").alias("alias_count"))
        .select("event_alias", "alias_count", _events(hits).alias("total_hyphenated"))
    )


def dq_multi_mortgage_consumers(applicants: DataFrame) -> DataFrame:
    """Consumers linked to two or more distinct mortgage ids."""
    pairs = applicants.filter(
        F.col("applicant_consumer_id").isNotNull() & F.col("applicant_mortgage_id").isNotNull()
    ).select("applicant_consumer_id", "applicant_mortgage_id")
    per_consumer = pairs.groupBy("applicant_consumer_id").agg(
        F.count_distinct("applicant_mortgage_id").alias("n")
    )
    return per_consumer.agg(F.count_if(F.col("n") >= 2).alias("multi_mortgage_consumers"))


def dq_orphan_impact(mortgages: DataFrame, applicants: DataFrame, events: DataFrame) -> DataFrame:
    """Orphaned applicant links, and their consumers whose engagement cannot reach any real mortgage."""
    known = mortgages.select(F.col("mortgage_id").alias("applicant_mortgage_id"))
    with_key = applicants.filter(F.col("applicant_mortgage_id").isNotNull())
    orphans = with_key.join(known, "applicant_mortgage_id", "left_anti")
    attached = with_key.join(known, "applicant_mortgage_id", "left_semi").select("applicant_consumer_id")
    # distinct before the semi join: a consumer with a huge share of events collapses map-side
    engaged = (
        events.filter(repair_alias(F.col("event_alias")).isin(*config.ENGAGEMENT_ALIASES))
        .select(F.col("event_consumer_id").alias("applicant_consumer_id"))
        .distinct()
    )
    stranded = (
        orphans.select("applicant_consumer_id")
        .filter(F.col("applicant_consumer_id").isNotNull())
        .join(attached, "applicant_consumer_id", "left_anti")
        .join(engaged, "applicant_consumer_id", "left_semi")
    )
    counts = orphans.agg(F.count(F.lit(1)).alias("orphan_applicants"))
    return counts.select(
        "orphan_applicants",
        pct(F.col("orphan_applicants"), _count(applicants)).alias("orphan_pct"),
        stranded.select(F.count_distinct("applicant_consumer_id")).scalar().alias("orphan_consumers_with_engagement"),
    )


# declared checks
def _as_text(col: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, as text, with their counts."""
    dtype = df.schema[column].dataType.simpleString()
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(_as_text(F.col(column), dtype).alias("value"), "occurrences")
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null rows per column, in one pass: (column_name, null_rows) for every listed column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return agg.select(rows.alias("r")).select("r.*")


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact comparison), with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys with no parent row, with the number of child rows carrying each."""
    parents = parent.select(F.col(field).alias(column)).filter(F.col(column).isNotNull())
    return (
        child.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .join(parents, column, "left_anti")
    )


def check_no_engagement_before_first_email(events: DataFrame, applicants: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(mortgage, event) pairs where a linked consumer engaged strictly before the first email.

    Repeated events and links collapse to one row per pair. The join key is the consumer alone
    (any earlier date counts); adaptive execution deals a busy consumer's events to several tasks.
    """
    engagement = events.filter(
        (F.col("event_category") == config.CATEGORY_ENGAGEMENT)
        & F.col("event_date").isNotNull()
        & F.col("consumer_id").isNotNull()
    ).select("consumer_id", "event_id", "event_date")
    cohort_links = (
        applicants.filter(F.col("mortgage_id").isNotNull() & F.col("consumer_id").isNotNull())
        .select("mortgage_id", "consumer_id")
        .join(cohorts.filter(F.col("first_email_date").isNotNull()).select("mortgage_id", "first_email_date"), "mortgage_id")
        .groupBy("consumer_id", "mortgage_id")
        .agg(F.min("first_email_date").alias("first_email_date"))
    )
    joined = engagement.join(cohort_links, "consumer_id")
    early = joined.filter(F.col("event_date") < F.col("first_email_date"))
    return early.groupBy("mortgage_id", "event_id").agg(
        F.min("event_date").alias("event_date"), F.min("first_email_date").alias("first_email_date")
    )


def check_single_cohort(cohorts: DataFrame) -> DataFrame:
    """Mortgages with two or more distinct non-null cohort months."""
    return (
        cohorts.filter(F.col("cohort_month").isNotNull())
        .groupBy("mortgage_id")
        .agg(F.count_distinct("cohort_month").alias("cohort_count"))
        .filter(F.col("cohort_count") >= 2)
    )


# the declared uses, by model and column
UNIQUE_USES = (
    ("stg_mortgages", "mortgage_id"),
    ("stg_applicants", "applicant_id"),
    ("stg_events", "event_id"),
    ("mart_cohort_summary", "cohort_month"),
    ("mart_mortgage_detail", "mortgage_id"),
)
NOT_NULL_USES = (
    ("stg_mortgages", ("mortgage_id",)),
    ("stg_applicants", ("applicant_id", "mortgage_id", "consumer_id")),
    ("stg_events", ("event_id", "event_alias")),
    ("mart_cohort_engagement", ("lender", "cohort_month", "total_mortgages")),
    ("mart_cohort_summary", ("cohort_month", "total_mortgages")),
    ("mart_mortgage_detail", ("mortgage_id", "lender", "cohort_month")),
)
ACCEPTED_STATE_USES = ("stg_mortgages", "mart_mortgage_detail")
RELATIONSHIP_USES = ("stg_applicants", "stg_events")


def unique_checks(models) -> DataFrame:
    """All declared uniqueness checks: (model, column_name, value, occurrences)."""
    return _union(
        check_unique(models(m), c).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences")
        for m, c in UNIQUE_USES
    )


def not_null_checks(models) -> DataFrame:
    """All declared not-null checks with at least one null: (model, column_name, null_rows)."""
    return _union(
        check_not_null(models(m), list(cols)).select(F.lit(m).alias("model"), "column_name", "null_rows")
        for m, cols in NOT_NULL_USES
    ).filter(F.col("null_rows") > 0)


def accepted_state_checks(models) -> DataFrame:
    """Rejected mortgage states in staging and in the detail mart: (model, value, occurrences)."""
    return _union(
        check_accepted_values(models(m), "mortgage_state", config.STATES).select(
            F.lit(m).alias("model"), "value", "occurrences"
        )
        for m in ACCEPTED_STATE_USES
    )


def relationship_checks(models) -> DataFrame:
    """Orphan mortgage ids in the bridge and in the event log: (model, mortgage_id, child_rows)."""
    parent = models("stg_mortgages")
    return _union(
        check_relationships(models(m), "mortgage_id", parent, "mortgage_id").select(
            F.lit(m).alias("model"), "mortgage_id", "child_rows"
        )
        for m in RELATIONSHIP_USES
    )


def quality_report(models, spark) -> DataFrame:
    """All 25 checks as (model, column_name, check_name, failures, passed).

    ``models(name)`` returns a built model by its published name. Row checks of one model share
    one aggregate pass; the others each reduce to a count.
    """
    rows: list[Column] = []

    def add(model: str, column: str, check: str, failures: Column) -> None:
        rows.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.lit(check).alias("check_name"),
                failures.cast("long").alias("failures"),
            )
        )

    for m, c in UNIQUE_USES:
        add(m, c, "unique", _count(check_unique(models(m), c)))
    for m, cols in NOT_NULL_USES:
        nulls = models(m).select(F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])).scalar()
        for c in cols:
            add(m, c, "not_null", nulls.getField(c))
    for m in ACCEPTED_STATE_USES:
        add(m, "mortgage_state", "accepted_values", _count(check_accepted_values(models(m), "mortgage_state", config.STATES)))
    parent = models("stg_mortgages")
    for m in RELATIONSHIP_USES:
        orphans = check_relationships(models(m), "mortgage_id", parent, "mortgage_id")
        add(m, "mortgage_id", "relationships", orphans.select(F.coalesce(F.sum("child_rows"), F.lit(0))).scalar())
    early = check_no_engagement_before_first_email(
        models("stg_events"), models("stg_applicants"), models("int_mortgage_cohorts")
    )
    add("stg_events", "event_date", "no_engagement_before_first_email", _count(early))
    add("int_mortgage_cohorts", "cohort_month", "single_cohort", _count(check_single_cohort(models("int_mortgage_cohorts"))))
    report = spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return report.withColumn("passed", F.col("failures") == 0)
