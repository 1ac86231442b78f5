"""The penalised logistic regression agrees with a direct Newton solve of the same objective."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortscope.operators.regression import SWITCH_FEATURES, fit_penalised_logistic
from cohortscope.plans.models import Models


def newton_fit(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise 0.5 * |w|^2 + sum log(1 + exp(-t (w.x + b))) with an unpenalised intercept."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    penalty = np.eye(xa.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + penalty @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta[:-1]


def test_matches_newton_solution(spark, sf001):
    base = Models.from_dir(spark, sf001).signal_base.filter(F.col("in_cohort") == 1)
    rows = base.select(*SWITCH_FEATURES, "is_switched").collect()
    x = np.array([[r[f] for f in SWITCH_FEATURES] for r in rows], dtype=float)
    y = np.array([r["is_switched"] for r in rows], dtype=float)
    expected = newton_fit(x, y)
    got = {r["feature"]: (r["coef"], r["odds_ratio"]) for r in fit_penalised_logistic(base).collect()}
    for f, want in zip(SWITCH_FEATURES, expected):
        assert abs(got[f][0] - want) < 1e-4, (f, got[f][0], want)
        assert abs(got[f][1] - np.exp(got[f][0])) < 1e-12


def test_single_label_gives_no_rows(spark):
    rows = [(1, 0, 1, 0, 1, 1), (0, 0, 0, 1, 1, 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in (*SWITCH_FEATURES, "is_switched")))
    assert fit_penalised_logistic(df).count() == 0
