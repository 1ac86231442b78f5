"""How far the client summary's rates could be off by chance, from resampling the mortgages."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 4000
#: Percent of the resamples that lie below the range, and as many above it.
TAIL_PCT = 2.5


def metric_counts(frame: DataFrame, lender_cohort: DataFrame) -> DataFrame:
    """Per metric, how many mortgages switched and did not, in the one or two groups that it compares.

    ``frame`` is the signal base with its month flags, ``lender_cohort`` the standalone report's cohort. Returns
    ``metric`` and ``counts``.
    """
    switched = F.col("mortgage_state").eqNullSafe(F.lit("switched"))

    def pair(group):
        return F.count_if(group & switched), F.count_if(group & ~switched)

    intent, emailed, engaged = F.col("had_intent") == 1, F.col("in_cohort") == 1, F.col("timing_m1") == 1
    metrics = {
        "switch_rate_with_intent": pair(intent),
        "switch_rate_without_intent": pair(~intent),
        "intent_odds_ratio": (*pair(intent), *pair(~intent)),
        "m1_engaged_switch_rate": pair(emailed & engaged),
        "m1_not_engaged_switch_rate": pair(emailed & ~engaged),
    }
    wide = frame.agg(*[F.array(*counts).alias(name) for name, counts in metrics.items()])
    rows = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("counts")) for name in metrics]))
    fixed = wide.select(rows.alias("r")).select("r.*")
    per_lender = lender_cohort.filter(F.col("lender").isNotNull()).groupBy("lender").agg(F.array(*pair(F.lit(True))).alias("counts"))
    return fixed.unionByName(per_lender.select(F.concat(F.lit("switch_rate:"), "lender").alias("metric"), "counts"))


def resampled_range(metric: str, counts: list[int], total: int) -> tuple[float | None, float | None]:
    """The middle 95% of a metric over resamples of ``total`` mortgages, drawn with replacement.

    A metric depends only on how many mortgages of each kind a resample has, so these numbers are drawn at once.
    The draws depend on the metric's name alone.
    """
    if not total:
        return None, None
    rng = np.random.default_rng(zlib.crc32(metric.encode()))
    drawn = rng.multinomial(total, np.array([*counts, total - sum(counts)]) / total, size=RESAMPLES).astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        if len(counts) == 4:
            values = (drawn[:, 0] / drawn[:, 1]) / (drawn[:, 2] / drawn[:, 3])
        else:
            values = 100 * drawn[:, 0] / (drawn[:, 0] + drawn[:, 1])
    values = values[np.isfinite(values)]
    if not len(values):
        return None, None
    return tuple(float(x) for x in np.percentile(values, [TAIL_PCT, 100 - TAIL_PCT], method="inverted_cdf"))


def headline_figure_ranges(figures: DataFrame, counts: DataFrame, total: int) -> DataFrame:
    """The summary's switch rates and odds ratio, each with a 95% range.

    ``figures`` are the client summary's, ``counts`` come from :func:`metric_counts`, and ``total`` is the number of mortgages.
    Lender rates have one decimal in the summary, so their ranges do too. Both ends are null where the figure is.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ends = [resampled_range(m, list(c), total) for m, c in zip(b["metric"], b["counts"], strict=True)]
            yield pd.DataFrame({"metric": b["metric"], "low": [e[0] for e in ends], "high": [e[1] for e in ends]})

    found = counts.mapInPandas(ranges, "metric string, low double, high double")
    rounded = F.col("metric").startswith("switch_rate:")

    def shown(end: str):
        return F.when(F.col("value").isNotNull(), F.when(rounded, F.round(end, 1)).otherwise(F.col(end))).alias(end)

    return figures.join(found, "metric").select("metric", "value", shown("low"), shown("high"))
