"""States over time, journeys, households, matching and ranges: expected values worked out by hand or by plain loops.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope import config
from cohortscope.operators import audience, history, households, journeys, matching, ranges, survival
from cohortscope.operators.graph import components
from cohortscope.operators.staging import stg_applicants, stg_events, stg_mortgages
from cohortscope.sources import APPLICANTS_SCHEMA, EVENTS_SCHEMA, MORTGAGES_SCHEMA, STATE_CHANGES_SCHEMA

D = dt.date
T = dt.datetime


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_time_to_switch_by_hand(spark):
    first = D(2026, 6, 2)
    cohorts = spark.createDataFrame([*[(i, "A", first) for i in range(1, 9)], (9, None, first), (10, "A", None)], "mortgage_id long, lender string, first_email_date date")
    log = [
        (1, 1, "switched", D(2026, 6, 5)), (2, 2, "switched", D(2026, 6, 5)), (3, 3, "redeemed", D(2026, 6, 5)),
        (4, 5, "switched", D(2026, 6, 7)), (5, 6, "switched", D(2026, 6, 1)),  # before the first email: left out
        (6, 7, "switched", D(2026, 6, 13)),  # after the last day
        (7, 8, "switched", D(2026, 6, 4)), (8, 8, "open", D(2026, 6, 4)),  # closed in error
        (9, 9, "switched", D(2026, 6, 2)), (10, 10, "switched", D(2026, 6, 3)), (11, None, "switched", D(2026, 6, 3)), (12, 4, "switched", None),
    ]
    got = survival.time_to_switch_curve(cohorts, spark.createDataFrame(log, STATE_CHANGES_SCHEMA))
    assert _rows(got) == [("A", 3, 7, 2, pytest.approx(5 / 7)), ("A", 5, 4, 1, pytest.approx(5 / 7 * 3 / 4)), (None, 0, 1, 1, 0.0)]


LOG = [
    (1, 1, "switched", D(2025, 3, 1)), (2, 1, "switched", D(2025, 3, 1)), (3, 1, "switched", D(2025, 3, 9)),  # entered again
    (4, 1, "open", D(2025, 3, 20)), (5, 1, None, D(2025, 4, 1)),
    (7, 2, "open", D(2025, 1, 5)), (6, 2, "redeemed", D(2025, 1, 5)),  # the higher id counts
    (8, 99, "redeemed", D(2025, 2, 2)), (9, 98, "redeemed", None), (10, None, "open", D(2025, 1, 1)),
]
PERIODS = [
    (1, "open", None, D(2025, 3, 1), False), (1, "switched", D(2025, 3, 1), D(2025, 3, 20), False),
    (1, "open", D(2025, 3, 20), D(2025, 4, 1), False), (1, None, D(2025, 4, 1), None, True),
    (2, "open", None, None, True), (98, "open", None, None, True),
    (99, "open", None, D(2025, 2, 2), False), (99, "redeemed", D(2025, 2, 2), None, True),
]


def _history(spark):
    book = spark.createDataFrame([(1, "A", "fixed", "open", None, None), (2, "A", "fixed", "open", None, None)], MORTGAGES_SCHEMA)
    return history.mortgage_state_history(stg_mortgages(book), spark.createDataFrame(LOG, STATE_CHANGES_SCHEMA))


def test_state_history_by_hand(spark):
    assert _rows(_history(spark)) == sorted(PERIODS, key=repr)


def test_state_on_any_date_equals_a_replay_of_the_log(spark):
    days = [D(2025, 1, 1) + dt.timedelta(n) for n in range(100)]
    asked = spark.createDataFrame([(m, d) for m in (1, 2, 98, 99, 100) for d in days], "mortgage_id long, day date")
    got = {(r["mortgage_id"], r["day"]): r["state"] for r in history.with_state_at(asked, _history(spark), "day").collect()}
    for m, d in product((1, 2, 98, 99), days):
        seen = max(((c, i, s) for i, k, s, c in LOG if k == m and c and c <= d), default=(None, None, "open"), key=lambda x: x[:2])
        assert got.pop((m, d)) == seen[2]
    assert not got


def test_emails_after_close_by_hand(spark):
    sent = [
        (1, 5, 1, T(2025, 3, 1, 23), "email-sent"), (1, 5, 1, T(2025, 3, 1, 23), "email-sent"),  # on the day it closed, delivered twice
        (2, 5, 1, T(2025, 3, 25), "email_sent"),  # open again
        (3, None, 99, T(2025, 2, 4), "email_sent"), (4, 5, 99, T(2025, 2, 4), "intent"), (5, 5, None, T(2025, 2, 4), "email_sent"),
    ]
    got = history.emails_after_close(stg_events(spark.createDataFrame(sent, EVENTS_SCHEMA)), _history(spark))
    assert _rows(got) == [
        (1, 1, 5, D(2025, 3, 1), "switched", D(2025, 3, 1), 0), (3, 99, None, D(2025, 2, 4), "redeemed", D(2025, 2, 2), 2),
    ]


def test_review_to_intent_by_hand(spark):
    noon = T(2025, 5, 1, 12)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    events = [
        (1, 1, None, noon, "start-review"), (2, 1, None, noon - hour, "intent"), (3, 1, None, noon + 2 * hour, "intent"), (4, 1, None, noon + 3 * hour, "intent"),
        (5, 2, None, noon, "start_review"), (6, 2, None, noon, "intent"),  # at the same time
        (7, 3, None, noon, "start_review"), (8, 3, None, noon + tick, "intent"), (8, 3, None, noon + tick, "intent"),
        (9, 4, None, noon, "intent"), (10, 5, None, noon, "start_review"), (11, 6, None, noon, "logged_in"), (12, 7, None, None, "intent"), (13, None, None, noon, "intent"),
    ]
    book = [(1, "A", "f", "switched", None, None), (2, "A", "f", "Switched", None, None)]
    people = [(1, 1, 1), (2, 1, 1), (3, 2, 2), (4, 3, 3)]
    got = journeys.review_to_intent(
        spark.createDataFrame(events, EVENTS_SCHEMA), stg_applicants(spark.createDataFrame(people, APPLICANTS_SCHEMA)), stg_mortgages(spark.createDataFrame(book, MORTGAGES_SCHEMA))
    )
    assert _rows(got) == [
        (1, noon, noon + 2 * hour, "review_then_intent", 2.0, True),
        (2, noon, None, "intent_before_review", None, False),
        (3, noon, noon + tick, "review_then_intent", pytest.approx(1 / 3.6e9), False),
        (4, None, None, "intent_only", None, False),
        (5, noon, None, "review_only", None, False),
    ]


def _follows(moments: list[set], path: tuple) -> bool:
    at = 0
    for stage in path:
        while at < len(moments) and stage not in moments[at]:
            at += 1
        if at == len(moments):
            return False
        at += 1
    return True


def test_frequent_paths_equal_a_count_of_every_path(spark):
    rng = np.random.default_rng(5)
    stages = config.STAGES[:3]
    events, people = [], {}
    for person in range(12):
        times = rng.integers(0, 90, size=400 if person == 0 else 6)  # the first one is far busier than all others
        for i, day in enumerate(times):
            stage = stages[rng.integers(3)]
            events.append((i, person, None, T(2025, 1, 1) + dt.timedelta(days=int(day)), stage))
            people.setdefault(person, {}).setdefault(int(day), set()).add(stage)
    events += events[:50]
    expected = {}
    for n in range(2, 7):
        for path in product(stages, repeat=n):
            count = sum(_follows([m[d] for d in sorted(m)], path) for m in people.values())
            if 100 * count >= 25 * len(people):
                expected[" > ".join(path)] = (n, count, pytest.approx(100 * count / 12))
    got = journeys.frequent_stage_paths(spark.createDataFrame(events, EVENTS_SCHEMA), frequent_pct=25)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected
    assert max(v[0] for v in expected.values()) < 6


def test_frequent_paths_thin_out_only_very_busy_people(spark, monkeypatch):
    # made up for the test: 150 people with two steps each, and one with a step every day for a month
    steps = [(c, d, s) for c in range(150) for d, s in ((1, "email_sent"), (2, "intent"))] + [(999, d, "logged_in") for d in range(1, 29)]
    events = [(i, c, None, dt.datetime(2025, 1, d), s) for i, (c, d, s) in enumerate(steps)]

    def only_busy(batches, longest):
        for b in batches:
            assert set(b["consumer_id"]) <= {999}
            yield b

    monkeypatch.setattr(journeys, "needed_moments", only_busy)
    got = journeys.frequent_stage_paths(spark.createDataFrame(events, EVENTS_SCHEMA)).collect()
    assert [(r["path"], r["consumers"]) for r in got] == [("email_sent > intent", 150)]


def test_frequent_paths_without_events(spark):
    assert journeys.frequent_stage_paths(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []


def test_households_join_a_long_chain_and_a_large_group(spark):
    chain = [(m, m + d) for m in range(100) for d in (0, 1)]  # mortgage m is shared by people m and m + 1
    large = [(1000, 5000 + c) for c in range(3000)]
    alone = [(2000, 9000), (2001, 9000), (2001, 9000), (None, 9001), (2002, None)]
    rows = [(i, m, c) for i, (m, c) in enumerate([*reversed(chain), *large, *alone])]
    got = households.households(stg_applicants(spark.createDataFrame(rows, APPLICANTS_SCHEMA)))
    found = Counter((r["household_id"], r["household_consumers"], r["household_mortgages"]) for r in got.collect())
    assert found == {(0, 101, 100): 101, (5000, 3000, 1): 3000, (9000, 1, 2): 1}


def test_components_ignore_direction_repeats_and_nulls(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (7, 7), (9, None), (4, 5)], "u long, v long")
    assert _rows(components(edges)) == [(3, 3), (4, 3), (5, 3), (7, 7)]


def test_experiment_groups_keep_households_together(spark):
    book = spark.createDataFrame([(m, "A", "f", "redeemed" if m == 7 else "open", None, None) for m in range(2000)], MORTGAGES_SCHEMA)
    people = spark.createDataFrame([(i, m, 10**6 + m // 2) for i, m in enumerate(range(0, 1000))], APPLICANTS_SCHEMA)
    emailed = spark.createDataFrame([(5,)], "mortgage_id long")
    got = households.outreach_experiment_groups(stg_mortgages(book), emailed, stg_applicants(people)).collect()
    assert len(got) == 1998
    assert len({(r["household_id"], r["test_group"]) for r in got if r["household_id"]}) == 500
    assert abs(sum(r["test_group"] == "email" for r in got) - 999) <= 3 * (2 * 1998) ** 0.5


def test_active_people_from_daily_summaries(spark):
    days = [(1, D(2025, 1, 1)), (1, D(2025, 1, 2)), (2, D(2025, 1, 2)), (3, D(2025, 1, 9)), (None, D(2025, 1, 20)), (4, None)]
    events = spark.createDataFrame([(i, c, None, d and T(d.year, d.month, d.day), "intent") for i, (c, d) in enumerate(days)] * 2, EVENTS_SCHEMA)
    got = {r[0].day: tuple(r)[1:] for r in audience.active_consumers(audience.daily_summaries(stg_events(events))).collect()}
    assert got == {1: (1, 1, 1), 2: (2, 2, 2), **dict.fromkeys(range(3, 8), (0, 2, 2)), 8: (0, 2, 2), 9: (1, 1, 3)}


def test_active_people_are_within_five_percent(spark):
    people = spark.range(200_000).select(F.lit("engagement").alias("event_category"), (F.col("id") % 60_000).alias("consumer_id"), F.expr("date_add(date'2025-01-01', int(id % 10))").alias("event_date"))
    exact = {n: people.where(f"event_date > date_sub(date'2025-01-10', {n}) ").select("consumer_id").distinct().count() for n in (1, 7, 28)}
    last = audience.active_consumers(audience.daily_summaries(people)).orderBy(F.desc("activity_date")).first()
    for n, count in exact.items():
        assert last[f"active_{n}d"] == pytest.approx(count, rel=0.05)


def _matching_tables(spark):
    rng = np.random.default_rng(2)
    rows = []
    for m in range(6000):
        lender = "AB"[int(rng.random() < 0.5)]
        emailed = int(rng.random() < (0.7 if lender == "A" else 0.2))
        switched = int(rng.random() < (0.5 if lender == "A" else 0.1))  # depends on the lender, not on emails
        rows.append((m, lender, None if m % 3 else "fixed", D(2025 + m % 2, 1, 1), emailed, switched))
    base = spark.createDataFrame(rows, "mortgage_id long, lender string, mortgage_type string, expiry_date date, in_cohort int, is_switched int")
    return base, spark.createDataFrame([(0, 0, 1)], "applicant_id long, mortgage_id long, consumer_id long")


def test_matching_removes_a_difference_that_a_trait_explains(spark):
    base, applicants = _matching_tables(spark)
    got = {(r["trait"], r["value"]): tuple(r)[2:] for r in matching.matched_email_effect(base, applicants).collect()}
    emailed, never, matched = got["is_switched", "1"]
    assert emailed - never > 15 and abs(emailed - matched) < 4
    assert got["lender", "A"][2] == pytest.approx(got["lender", "A"][0], abs=1)
    for trait in matching.TRAITS:
        for k in range(3):
            assert sum(v[k] for (t, _), v in got.items() if t == trait) == pytest.approx(100)
    assert ("mortgage_type", None) in got


def test_matching_scores_minimise_the_penalised_loss(spark):
    base, applicants = _matching_tables(spark)
    cells = matching.trait_cells(base, applicants)
    scored = matching.emailing_scores(cells, 6000.0).toPandas()
    columns = [(scored[t].isna() if v is None else scored[t] == v) for t in matching.TRAITS for v in scored[t].astype(object).where(scored[t].notna(), None).unique()]
    x, y, n = np.column_stack([*columns, np.ones(len(scored))]).astype(float), scored["emailed"].to_numpy(), scored["n"].to_numpy()
    penalty, w = np.diag([*[1.0] * len(columns), 0.0]), np.zeros(len(columns) + 1)
    for _ in range(50):  # Newton's method on the same objective
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(penalty + (x.T * (n * p * (1 - p))) @ x, penalty @ w + x.T @ (n * (p - y)))
    assert scored["score"].to_numpy() == pytest.approx(1 / (1 + np.exp(-x @ w)), abs=1e-4)


def test_matching_needs_both_groups(spark):
    base, applicants = _matching_tables(spark)
    assert matching.matched_email_effect(base.where("in_cohort = 1"), applicants).collect() == []


def test_ranges_cover_the_true_rate():
    rng, hits = np.random.default_rng(3), 0
    for i in range(300):
        switched = int(rng.binomial(400, 0.3))
        low, high = ranges.resampled_range(f"m{i}", [switched, 400 - switched], 1000)
        hits += low <= 30 <= high
    assert 270 <= hits <= 297


def test_ranges_of_undefined_figures():
    assert ranges.resampled_range("none", [0, 0], 50) == (None, None)
    assert ranges.resampled_range("none", [0, 0], 0) == (None, None)
    assert ranges.resampled_range("all", [9, 0], 50) == (100.0, 100.0)


def test_reconciled_extracts_by_hand(spark):
    book = spark.createDataFrame([(1, "A", "f", "switched", None, None), (2, "A", "f", None, None, None), (3, "A", "f", "open", None, None)], MORTGAGES_SCHEMA)
    people = spark.createDataFrame([(1, 1, 5), (2, 1, 5), (3, 50, 6), (4, None, 6)], APPLICANTS_SCHEMA)
    events = spark.createDataFrame([(1, 5, 1, None, "email_sent"), (1, 5, 1, None, "email_sent"), (2, 5, None, None, "intent")], EVENTS_SCHEMA)
    log = spark.createDataFrame([(1, 1, "switched", D(2025, 1, 1)), (2, 2, None, D(2027, 1, 1)), (3, 60, "open", None), (4, 3, "open ", D(2025, 1, 1))], STATE_CHANGES_SCHEMA)
    assert _rows(history.reconcile_extracts(book, people, events, log)) == [
        (1, True, 2, 2, 1, "switched", "switched", False), (2, True, 0, 0, 1, None, None, False), (3, True, 0, 0, 1, "open", "open ", True),
        (50, False, 1, 0, 0, None, "open", False), (60, False, 0, 0, 1, None, "open", False),
    ]
