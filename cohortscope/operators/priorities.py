"""Whom to contact next: each lender's open mortgages, ranked by how likely they are to switch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.ranking import global_rank
from cohortscope.operators.regression import SWITCH_FEATURES, fit_weights
from cohortscope.session import shared_dir

FEATURES = (*SWITCH_FEATURES, "timing_m1", "timing_m2", "timing_m3")


def outreach_priorities(base: DataFrame) -> DataFrame:
    """Open emailed mortgages with their probability of switching and their place among their lender's.

    ``base`` is :func:`cohortscope.operators.signals.signal_base`. The probability comes from the penalised
    logistic regression over the emailed mortgages that switched or were redeemed. Likelier ones come
    first, then those whose deal ends earlier (unknown dates last), then smaller ids. Mortgages without a
    lender are ranked together. There are no rows if all settled mortgages ended alike.
    """
    shared_dir(base.sparkSession)  # makes sure a checkpoint folder is set
    known = base.where("in_cohort = 1 AND mortgage_state IN ('open', 'switched', 'redeemed')")
    known = known.select("mortgage_id", "consumer_id", "lender", "expiry_date", "mortgage_state", "is_switched", *FEATURES).checkpoint()
    fitted = fit_weights(known.where("mortgage_state <> 'open'"), FEATURES, "is_switched")
    weights, intercept = fitted or ([0.0] * len(FEATURES), 0.0)
    logit = reduce(lambda total, wf: total + F.lit(wf[0]) * F.col(wf[1]), zip(weights, FEATURES, strict=True), F.lit(intercept))
    scored = known.where((F.col("mortgage_state") == "open") & F.lit(fitted is not None)).select(
        "mortgage_id", "consumer_id", "lender", "expiry_date", (1 / (1 + F.exp(-logit))).alias("switch_probability")
    )
    order = F.struct("lender", (-F.col("switch_probability")).alias("p"), F.col("expiry_date").isNull().alias("undated"), "expiry_date", "mortgage_id")
    # ranked over all lenders at once, as one of them may hold most rows
    ranked = global_rank(scored.withColumn("place", order), "place")
    first = ranked.groupBy(F.col("lender").alias("of")).agg(F.min("rank").alias("first"))
    # a row per lender goes to every task, as a shuffle would bring all mortgages of a lender to one
    return ranked.join(F.broadcast(first), F.col("lender").eqNullSafe(F.col("of"))).select(*scored.columns, (F.col("rank") - F.col("first") + 1).alias("priority"))
