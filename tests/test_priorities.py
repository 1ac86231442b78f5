"""Contact priorities against a direct solve and sort. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from cohortscope.operators.priorities import FEATURES, outreach_priorities

SCHEMA = "mortgage_id long, consumer_id long, lender string, expiry_date date, mortgage_state string, in_cohort int, is_switched int, " + ", ".join(f"{f} int" for f in FEATURES)


def _rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    states = itertools.cycle(["open", "switched", "redeemed", "open", "Switched", None])
    out = []
    for i in range(600):
        flags = (rng.random(len(FEATURES)) < 0.4).astype(int).tolist()
        state = next(states)
        if state in ("switched", "redeemed"):
            state = "switched" if rng.random() < 0.2 + 0.6 * flags[0] else "redeemed"
        expiry = None if i % 7 == 0 else dt.date(2026, 1 + i % 3, 1)
        out.append((i, i % 50 or None, [None, "A", "A", "a"][i % 4], expiry, state, int(i % 11 > 0), int(state == "switched"), *flags))
    return out


def _solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton steps on the penalised loss; the last weight is the intercept, without a penalty."""
    x, penalty = np.c_[x, np.ones(len(x))], np.diag([1.0] * x.shape[1] + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_priorities_equal_a_direct_solve_and_sort(spark):
    rows = _rows()
    settled = [r for r in rows if r[5] and r[4] in ("switched", "redeemed")]
    w = _solve(np.array([r[7:] for r in settled], dtype=float), np.array([r[6] for r in settled]))
    found = {r.mortgage_id: r for r in outreach_priorities(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    still_open = [r for r in rows if r[5] and r[4] == "open"]
    assert sorted(found) == [r[0] for r in still_open]
    for r in still_open:
        own = found[r[0]]
        assert (own.consumer_id, own.lender, own.expiry_date) == r[1:4]
        assert abs(own.switch_probability - 1 / (1 + np.exp(-(np.dot(r[7:], w[:-1]) + w[-1])))) < 1e-4
    for lender in (None, "A", "a"):
        own = [r for r in found.values() if r.lender == lender]
        own.sort(key=lambda r: (-r.switch_probability, r.expiry_date or dt.date.max, r.mortgage_id))
        assert [r.priority for r in own] == list(range(1, len(own) + 1))


def test_no_priorities_without_both_outcomes(spark):
    rows = [r for r in _rows() if r[4] != "redeemed"]
    assert outreach_priorities(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert outreach_priorities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mortgages_of_a_lender_are_not_gathered(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = outreach_priorities(spark.createDataFrame(_rows(), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
