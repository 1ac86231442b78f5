"""Behavioural-signals analysis: which early engagement predicts switching.

Everything here derives from :func:`signal_base`, one row per mortgage (emailed or not), so each
table is an aggregate over a per-mortgage DataFrame. Small fixed grids (six funnel stages, three
months by engaged or not, forty histogram bins) are spelled out as literal rows and joined on
their key; one-row totals enter as scalar subqueries, evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.functions import pct, pct_half_up, ratio, stage_label
from cohortscope.operators.engagement import highest_stage
from cohortscope.session import shared_dir

def signal_base(facts: DataFrame, primary: DataFrame) -> DataFrame:
    """One row per mortgage with primary consumer, first dates, month 1-3 stage flags and outcomes.

    ``facts`` is :func:`cohortscope.operators.facts.mortgage_facts` over every mortgage and
    ``primary`` the primary consumer per bridge mortgage id. Email reach equals cohort
    membership; ``had_intent`` means an intent at any time, even without an email.
    """
    in_cohort = F.when(F.col("first_email_date").isNotNull(), 1).otherwise(0)
    intent = F.col("first_intent_date")
    base = facts.join(primary, "mortgage_id", "left").select(
        "mortgage_id",
        "lender",
        "mortgage_type",
        "mortgage_state",
        "expiry_date",
        "closed_date",
        "consumer_id",
        "first_email_date",
        "first_intent_date",
        in_cohort.alias("reached_email_sent"),
        *[(F.col(f"reached_{s}") * in_cohort).alias(f"reached_{s}") for s in config.ENGAGEMENT_ALIASES],
        F.when(intent.isNotNull(), 1).otherwise(0).alias("had_intent"),
        F.when(F.col("mortgage_state") == "switched", 1).otherwise(0).alias("is_switched"),
        in_cohort.alias("in_cohort"),
        F.datediff(intent, F.col("first_email_date")).alias("days_to_intent"),
        F.datediff(F.col("closed_date"), F.col("first_email_date")).alias("days_to_close"),
        *[F.col(f"timing_m{k}") for k in (1, 2, 3)],
    )
    stage = highest_stage()
    return base.select(
        *[c for c in base.columns if not c.startswith("timing_") and not c.startswith("days_")],
        stage.alias("funnel_stage_reached"),
        stage_label(stage, config.STAGE_DISPLAY_LABELS).alias("funnel_stage_label"),
        "days_to_intent",
        "days_to_close",
        *[F.col(f"timing_m{k}") for k in (1, 2, 3)],
    )


SIGNAL_BASE_COLUMNS = [
    "mortgage_id",
    "lender",
    "mortgage_type",
    "mortgage_state",
    "expiry_date",
    "closed_date",
    "consumer_id",
    "first_email_date",
    "first_intent_date",
    *[f"reached_{s}" for s in config.STAGES],
    "had_intent",
    "is_switched",
    "in_cohort",
    "funnel_stage_reached",
    "funnel_stage_label",
    "days_to_intent",
    "days_to_close",
]


def signal_base_view(base: DataFrame) -> DataFrame:
    """The published columns of :func:`signal_base` (without the internal timing flags)."""
    return base.select(*SIGNAL_BASE_COLUMNS)


def _cohort(base: DataFrame) -> DataFrame:
    return base.filter(F.col("in_cohort") == 1)


def _rows(*rows: Column) -> Column:
    """Explode literal structs into rows."""
    return F.explode(F.array(*rows))


def universe_waterfall(base: DataFrame, events: DataFrame) -> DataFrame:
    """Six independent universe counts over all mortgages, each with its share of the book.

    ``events`` is the raw or staged event log; only its distinct consumer ids are used.
    """
    consumer_col = "event_consumer_id" if "event_consumer_id" in events.columns else "consumer_id"
    active = (
        events.select(F.col(consumer_col).alias("consumer_id"))
        .filter(F.col("consumer_id").isNotNull())
        .distinct()
        .withColumn("_has_event", F.lit(True))
    )
    # One row per consumer before the join: the many mortgages without one become a single row.
    per_consumer = base.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("c1"),
        F.count_if(F.col("in_cohort") == 1).alias("c4"),
        F.count_if(F.col("had_intent") == 1).alias("c5"),
        F.count_if(F.col("is_switched") == 1).alias("c6"),
    )
    known, seen = F.col("consumer_id").isNotNull(), F.col("_has_event")
    sums = {"c1": F.col("c1"), "c2": F.when(known, F.col("c1")), "c3": F.when(seen, F.col("c1"))}
    sums |= {c: F.col(c) for c in ("c4", "c5", "c6")}
    flagged = per_consumer.join(active, "consumer_id", "left")
    counts = flagged.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(c) for c, v in sums.items()])
    labels = [
        "All mortgages",
        "Has a consumer (in applicants)",
        "Has at least one event (via consumer)",
        "Has first email_sent (cohort)",
        "Showed intent",
        "Switched",
    ]
    steps = _rows(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(lab).alias("universe"), F.col(f"c{i + 1}").alias("n"))
            for i, lab in enumerate(labels)
        ]
    )
    return counts.select(steps.alias("s"), F.col("c1").alias("total")).select(
        F.col("s.step").alias("step"),
        F.col("s.universe").alias("universe"),
        F.col("s.n").alias("mortgage_count"),
        pct_half_up(F.col("s.n"), F.col("total")).alias("pct_of_total"),
    )


def funnel_conversion(base: DataFrame) -> DataFrame:
    """Mortgages reaching each stage in months 1-3 over the cohort, with step change and drop-off."""
    sums = _cohort(base).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(f"reached_{s}"), F.lit(0)).cast("long").alias(s) for s in config.STAGES],
    )
    rows = []
    for i, s in enumerate(config.STAGES):
        prev = F.col(config.STAGES[i - 1]) if i > 0 else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(i + 1).alias("stage_order"),
                F.lit(s).alias("stage"),
                F.lit(config.STAGE_DISPLAY_LABELS[i + 1]).alias("label"),
                F.col(s).alias("mortgage_count"),
                prev.alias("prev"),
            )
        )
    exploded = sums.select(_rows(*rows).alias("r"), "cohort_size").select("r.*", "cohort_size")
    count, prev = F.col("mortgage_count"), F.col("prev")
    share = ratio(count, prev)
    return exploded.select(
        "stage_order",
        "stage",
        "label",
        "mortgage_count",
        pct(count, F.col("cohort_size")).alias("pct_of_cohort"),
        F.when(prev.isNotNull() & (prev != 0), (share - 1) * 100).alias("stage_to_stage"),
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.lit(0.0))
        .otherwise((1 - share) * 100)
        .alias("drop_pct"),
    )


def funnel_by_lender(base: DataFrame) -> DataFrame:
    """Per lender, the number and share of its email cohort reaching each stage in months 1-3."""
    per_lender = (
        _cohort(base)
        .filter(F.col("lender").isNotNull())
        .groupBy("lender")
        .agg(
            F.count(F.lit(1)).alias("size"),
            *[F.coalesce(F.sum(f"reached_{s}"), F.lit(0)).cast("long").alias(s) for s in config.STAGES],
        )
    )
    rows = [
        F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"), F.col(s).alias("mortgage_count"))
        for i, s in enumerate(config.STAGES)
    ]
    return per_lender.select("lender", "size", _rows(*rows).alias("r")).select(
        "lender",
        "r.stage_order",
        "r.stage",
        "r.mortgage_count",
        pct(F.col("r.mortgage_count"), F.col("size")).alias("pct_of_lender"),
    )


POST_EXPIRY = "post-expiry (SVR rollover)"
PRE_EXPIRY = "pre-expiry (outcome pending)"


def open_expiry_status(mortgages: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Split open mortgages into post-expiry and pre-expiry as of a fixed date.

    ``mortgages`` has ``mortgage_state`` and ``expiry_date``. A null expiry is labelled
    pre-expiry but flagged in neither group.
    """
    expiry = F.col("expiry_date")
    day = F.lit(as_of).cast("date")
    counts = mortgages.filter(F.col("mortgage_state") == "open").agg(
        F.count(F.lit(1)).alias("open_total"),
        F.count_if(expiry <= day).alias("post"),
        F.count_if(expiry > day).alias("pre_flagged"),
    )
    rows = _rows(
        F.struct(F.lit(POST_EXPIRY).alias("expiry_status"), F.col("post").alias("n"), F.col("post").alias("flagged")),
        F.struct(
            F.lit(PRE_EXPIRY).alias("expiry_status"),
            (F.col("open_total") - F.col("post")).alias("n"),
            F.col("pre_flagged").alias("flagged"),
        ),
    )
    return counts.select(rows.alias("r"), "open_total").select(
        F.col("r.expiry_status").alias("expiry_status"),
        F.col("r.n").alias("open_mortgages"),
        pct(F.col("r.n"), F.col("open_total")).alias("pct_of_open"),
        F.col("r.flagged").alias("flagged_mortgages"),
    )


def outcome_by_funnel_stage(base: DataFrame) -> DataFrame:
    """Counts and row percents of each observed state by highest stage, zero-filled.

    Every observed state gets one row per stage 0-6 from a per-state aggregate; the inner
    equi-join with per-stage totals keeps only observed stages. No pairwise product is formed.
    """
    rows = base.filter(F.col("mortgage_state").isNotNull())
    stages = range(len(config.STAGE_DISPLAY_LABELS))
    per_state = rows.groupBy("mortgage_state").agg(
        *[F.count_if(F.col("funnel_stage_reached") == s).alias(f"s{s}") for s in stages]
    )
    grid = per_state.select(
        "mortgage_state",
        _rows(*[F.struct(F.lit(s).alias("stage"), F.col(f"s{s}").alias("n")) for s in stages]).alias("r"),
    ).select("mortgage_state", F.col("r.stage").alias("funnel_stage_reached"), F.col("r.n").alias("mortgages"))
    totals = rows.groupBy("funnel_stage_reached").agg(F.count(F.lit(1)).alias("stage_total"))
    return grid.join(F.broadcast(totals), "funnel_stage_reached").select(
        "funnel_stage_reached",
        stage_label(F.col("funnel_stage_reached"), config.STAGE_DISPLAY_LABELS).alias("funnel_stage_label"),
        "mortgage_state",
        "mortgages",
        pct(F.col("mortgages"), F.col("stage_total")).alias("row_pct"),
    )


def intent_switch_rate(base: DataFrame) -> DataFrame:
    """Switch rate for mortgages with and without an intent signal at any time."""
    return base.groupBy("had_intent").agg(
        F.when(F.col("had_intent") == 1, "Showed intent").otherwise("No intent signal").alias("label"),
        F.coalesce(F.sum("is_switched"), F.lit(0)).cast("long").alias("switched"),
        F.count(F.lit(1)).alias("total"),
        pct(F.sum("is_switched"), F.count(F.lit(1))).alias("switch_rate"),
    )


def intent_odds_ratio(base: DataFrame) -> DataFrame:
    """Unsmoothed odds ratio of switching, intent against no intent; null on empty groups or zero odds."""
    agg = base.agg(
        F.count_if(F.col("had_intent") == 1).alias("n1"),
        F.count_if((F.col("had_intent") == 1) & (F.col("is_switched") == 1)).alias("s1"),
        F.count_if(F.col("had_intent") == 0).alias("n0"),
        F.count_if((F.col("had_intent") == 0) & (F.col("is_switched") == 1)).alias("s0"),
    )
    r1 = ratio(F.col("s1"), F.col("n1"))
    r0 = ratio(F.col("s0"), F.col("n0"))
    odds1 = F.try_divide(r1, 1 - r1)
    odds0 = F.try_divide(r0, 1 - r0)
    return agg.select(
        r1.alias("rate_with_intent"),
        r0.alias("rate_without_intent"),
        F.try_divide(odds1, odds0).alias("odds_ratio"),
    )


def _days_to_intent(base: DataFrame) -> DataFrame:
    return base.filter((F.col("had_intent") == 1) & F.col("days_to_intent").isNotNull()).select(
        F.col("days_to_intent").alias("x")
    )


def days_to_intent_histogram(base: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width bins of days from first email to first intent, from min to max, empty bins kept.

    Bin indexes are exact integer arithmetic: ``min(bins * (x - lo) div (hi - lo), bins - 1)``.
    When all values are equal the range is widened by half a day each way.

    The values are first reduced to a count per distinct day value (bounded by the calendar span,
    not by the number of mortgages) and that small table is checkpointed, so the range and the
    bin counts are both read from it and the per-mortgage input is computed once.
    """
    shared_dir(base.sparkSession)  # makes sure a checkpoint folder is set
    per_value = _days_to_intent(base).groupBy("x").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    stats = per_value.select(
        F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"), F.sum("c").alias("n")).alias("s")
    ).scalar()
    lo, hi, n = stats.getField("lo"), stats.getField("hi"), stats.getField("n")
    width = hi - lo
    offset = (F.col("x") - lo) * bins
    idx = F.when(width == 0, F.lit(bins // 2)).otherwise(
        F.least((offset - F.pmod(offset, width)) / width, F.lit(bins - 1))
    )
    counts = per_value.groupBy(idx.cast("int").alias("bin")).agg(F.sum("c").alias("mortgages"))
    start = F.when(width == 0, lo - 0.5).otherwise(lo.cast("double"))
    span = F.when(width == 0, F.lit(1.0)).otherwise(width.cast("double"))
    grid = base.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).filter(F.coalesce(n, F.lit(0)) > 0)
    return grid.join(counts, "bin", "left").select(
        "bin",
        (start + F.col("bin") * span / bins).alias("bin_start"),
        (start + (F.col("bin") + 1) * span / bins).alias("bin_end"),
        F.coalesce(F.col("mortgages"), F.lit(0)).cast("long").alias("mortgages"),
    )


def _quantile_rows(values: DataFrame, quantiles: tuple[float, ...], agg_fn) -> DataFrame:
    stats = values.agg(agg_fn(F.col("x").cast("double")).alias("v"), F.count(F.lit(1)).alias("n"))
    rows = _rows(*[F.struct(F.lit(float(q)).alias("quantile"), F.lit(i).alias("i")) for i, q in enumerate(quantiles)])
    return stats.select(rows.alias("r"), "v", "n").select(
        F.col("r.quantile").alias("quantile"),
        F.when(F.col("n") > 0, F.col("v")[F.col("r.i")]).cast("double").alias("value"),
        F.col("n"),
    )


def days_to_intent_quantiles(base: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Exact quantiles of days to first intent, linearly interpolated between order statistics.

    With the n values sorted as v0 <= ... <= v(n-1) and h = (n - 1) q, the value is
    ``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])``. The values are reduced to a count
    per distinct day value (bounded by the calendar span, not by the number of mortgages); a
    running count over that small table locates each order statistic.
    """
    shared_dir(base.sparkSession)  # makes sure a checkpoint folder is set
    per_value = _days_to_intent(base).groupBy("x").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    running = per_value.withColumn(
        "cum", F.sum("c").over(Window.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    n = per_value.select(F.coalesce(F.sum("c"), F.lit(0)).cast("long")).scalar()
    aggs = []
    for i, q in enumerate(quantiles):
        h = (n - 1) * F.lit(float(q))
        aggs += [
            F.min(F.when(F.col("cum") > F.floor(h), F.col("x"))).alias(f"lo{i}"),
            F.min(F.when(F.col("cum") > F.ceil(h), F.col("x"))).alias(f"hi{i}"),
        ]
    picked = running.agg(*aggs)
    rows = []
    for i, q in enumerate(quantiles):
        h = (n - 1) * F.lit(float(q))
        lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
        value = F.when(n > 0, lo + (h - F.floor(h)) * (hi - lo)).cast("double")
        rows.append(F.struct(F.lit(float(q)).alias("quantile"), value.alias("value"), n.alias("n")))
    return picked.select(_rows(*rows).alias("r")).select("r.*")


def approx_days_to_intent_quantiles(
    base: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of days to first intent with a mergeable sketch (rank error ~1/accuracy)."""
    qs = F.array(*map(F.lit, quantiles))
    return _quantile_rows(_days_to_intent(base), quantiles, lambda x: F.percentile_approx(x, qs, accuracy))


def cohort_rate_matrix(base: DataFrame, min_size: int = 10) -> DataFrame:
    """Intent, switch and click rates per cohort month, for cohorts of at least ``min_size``."""
    return (
        _cohort(base)
        .groupBy(F.trunc("first_email_date", "month").alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("cohort_mortgages"),
            (F.avg("had_intent") * 100).alias("intent_rate"),
            (F.avg("is_switched") * 100).alias("switch_rate"),
            (F.avg("reached_email_clicked") * 100).alias("click_rate"),
        )
        .filter(F.col("cohort_mortgages") >= min_size)
        .select(
            "cohort_month",
            F.date_format("cohort_month", "MMM yyyy").alias("cohort_label"),
            "cohort_mortgages",
            "intent_rate",
            "switch_rate",
            "click_rate",
        )
    )


def engagement_timing_flags(base: DataFrame) -> DataFrame:
    """Per cohort mortgage: engaged (click, login, read or review) in calendar months 1, 2, 3."""
    return _cohort(base).select(
        "mortgage_id",
        *[F.col(f"timing_m{k}").alias(f"engaged_m{k}") for k in (1, 2, 3)],
        "had_intent",
        "is_switched",
    )


def timing_outcome_rates(timing: DataFrame) -> DataFrame:
    """Intent and switch rates of engaged versus not engaged mortgages, for each of months 1-3."""
    aggs = []
    for k in (1, 2, 3):
        for e in (1, 0):
            cell = F.col(f"engaged_m{k}") == e
            aggs += [
                F.count_if(cell).alias(f"n{k}{e}"),
                F.sum(F.when(cell, F.col("had_intent"))).alias(f"i{k}{e}"),
                F.sum(F.when(cell, F.col("is_switched"))).alias(f"s{k}{e}"),
            ]
    wide = timing.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f"Month {k}").alias("month"),
            F.lit("Engaged" if e else "Not engaged").alias("engaged"),
            F.col(f"n{k}{e}").alias("n"),
            (ratio(F.col(f"i{k}{e}"), F.col(f"n{k}{e}")) * 100).alias("intent_rate"),
            (ratio(F.col(f"s{k}{e}"), F.col(f"n{k}{e}")) * 100).alias("switch_rate"),
        )
        for k in (1, 2, 3)
        for e in (1, 0)
    ]
    return wide.select(_rows(*rows).alias("r")).select("r.*")


def first_engagement_month_outcomes(base: DataFrame) -> DataFrame:
    """Intent and outcomes of cohort mortgages by the first month (1-3) in which they engaged, 0 for never.

    Intent alone is no engagement. Every mortgage counts once; all four rows are always there.
    """
    month = F.lit(0)
    for k in (3, 2, 1):
        month = F.when(F.col(f"timing_m{k}") == 1, k).otherwise(month)
    grouped = _cohort(base).select(month.alias("g"), "had_intent", "mortgage_state")
    conditions = {
        "total_mortgages": F.lit(True),
        "total_intent": F.col("had_intent") == 1,
        **{f"total_{s}": F.col("mortgage_state") == s for s in ("switched", "redeemed", "open")},
    }
    wide = grouped.agg(*[F.count_if((F.col("g") == k) & cond).alias(f"{c}_{k}") for k in range(4) for c, cond in conditions.items()])
    rows = [F.struct(F.lit(k).alias("first_engaged_month"), *[F.col(f"{c}_{k}").alias(c) for c in conditions]) for k in range(4)]
    rates = {"intent_rate": "total_intent", "switch_rate": "total_switched", "redemption_rate": "total_redeemed"}
    return wide.select(_rows(*rows).alias("r")).select("r.*").withColumns(
        {rate: pct(F.col(count), F.col("total_mortgages")) for rate, count in rates.items()}
    )


def client_headline_figures(
    waterfall: DataFrame,
    switch_rates: DataFrame,
    odds: DataFrame,
    timing_rates: DataFrame,
    lenders: DataFrame,
) -> DataFrame:
    """Headline figures of the client summary as (metric, value) rows.

    Each figure is read from the table that defines it, as a scalar subquery, so it equals that
    table exactly and is null when its source row or value is missing. Lender switch rates come
    from the per-lender outcome rows (the total row excluded).
    """

    def one(df: DataFrame, value: str, cond: Column | None = None) -> Column:
        rows = df.filter(cond) if cond is not None else df
        return rows.select(F.col(value).cast("double")).scalar()

    fixed = [
        ("total_mortgages", one(waterfall, "mortgage_count", F.col("step") == 1)),
        ("emailed_mortgages", one(waterfall, "mortgage_count", F.col("step") == 4)),
        ("emailed_pct", one(waterfall, "pct_of_total", F.col("step") == 4)),
        ("switch_rate_with_intent", one(switch_rates, "switch_rate", F.col("had_intent") == 1)),
        ("switch_rate_without_intent", one(switch_rates, "switch_rate", F.col("had_intent") == 0)),
        ("intent_odds_ratio", one(odds, "odds_ratio")),
        (
            "m1_engaged_switch_rate",
            one(timing_rates, "switch_rate", (F.col("month") == "Month 1") & (F.col("engaged") == "Engaged")),
        ),
        (
            "m1_not_engaged_switch_rate",
            one(timing_rates, "switch_rate", (F.col("month") == "Month 1") & (F.col("engaged") == "Not engaged")),
        ),
    ]
    spark = waterfall.sparkSession
    head = spark.range(1).select(
        _rows(*[F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in fixed]).alias("r")
    ).select("r.metric", "r.value")
    per_lender = lenders.filter(~F.col("is_total") & F.col("lender").isNotNull()).select(
        F.concat(F.lit("switch_rate:"), F.col("lender")).alias("metric"), F.col("switch_rate").cast("double").alias("value")
    )
    return head.unionByName(per_lender)
