"""Penalised logistic regression of switching on early funnel signals.

The model minimises ``0.5 * |w|^2 + sum_i log(1 + exp(-t_i (w . x_i + b)))`` (L2 strength 1,
intercept unpenalised, features unscaled). With five 0/1 features and a 0/1 label there are at
most 64 distinct rows, so the cohort is first reduced by a distributed aggregate to its distinct
(features, label) cells with their counts, and MLlib fits the weighted cells. MLlib minimises the
weighted *mean* loss plus ``regParam / 2 * |w|^2``; with ``regParam = 1 / n`` (n the total
weight) that is the objective above divided by n, so the minimiser is the same.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Features in model order, as columns of the signal base.
SWITCH_FEATURES = ("had_intent", "reached_start_review", "reached_subtopic_read", "reached_logged_in", "reached_email_clicked")

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), False),
        T.StructField("coef", T.DoubleType(), True),
        T.StructField("odds_ratio", T.DoubleType(), True),
    ]
)


def weighted_cells(rows: DataFrame, features: tuple[str, ...], label: str) -> DataFrame:
    """Distinct (features, label) combinations with their row counts as ``weight``."""
    return rows.groupBy(*features, label).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_weights(rows: DataFrame, features: tuple[str, ...], label: str) -> tuple[list[float], float] | None:
    """The weight of each feature and the intercept, or nothing when the label takes fewer than two values.

    With a single value the intercept has no finite minimiser.
    """
    # at most 2^k cells for each label with k binary features: one partition keeps each optimizer
    # iteration to a single task
    cells = weighted_cells(rows, features, label).coalesce(1).cache()
    try:
        summary = cells.agg(F.sum("weight").alias("n"), F.count_distinct(label).alias("labels")).first()
        if summary is None or not summary["n"] or summary["labels"] < 2:
            return None
        assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
            cells.withColumn("label", F.col(label).cast("double"))
        )
        model = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / summary["n"],
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            family="binomial",
            maxIter=1000,
            tol=1e-10,
        ).fit(assembled)
        return model.coefficients.toArray().tolist(), float(model.intercept)
    finally:
        cells.unpersist()


def fit_penalised_logistic(
    rows: DataFrame, features: tuple[str, ...] = SWITCH_FEATURES, label: str = "is_switched"
) -> DataFrame:
    """Fit the L2-penalised logistic regression and return (feature, coef, odds_ratio).

    Returns no rows when the label takes a single value.
    """
    fitted = fit_weights(rows, features, label)
    found = [(f, float(c), float(math.exp(c))) for f, c in zip(features, fitted[0], strict=True)] if fitted else []
    return rows.sparkSession.createDataFrame(found, COEFFICIENT_SCHEMA)


def switch_logistic_regression(base: DataFrame) -> DataFrame:
    """Coefficients and odds ratios of switching on intent and four earlier funnel flags, over the cohort."""
    return fit_penalised_logistic(base.filter(F.col("in_cohort") == 1))
