"""Full expected results of the models, profiles and signal tables on a small hand-built book.

The book is the edge fixture with a mortgage of which nothing but its id and an email is known, links with one
side missing, and a repeated email. All values are made up, and the results were worked out from the definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortscope.operators import signals
from cohortscope.plans import jobs
from cohortscope.sources import APPLICANTS_SCHEMA, EVENTS_SCHEMA, MORTGAGES_SCHEMA
from tests.fixtures import APPLICANTS, EVENTS, MORTGAGES, D, T

UNKNOWN_MORTGAGE = (7, None, None, None, None, None)
HALF_LINKS = [(8, 7, None), (9, None, 15)]
MORE_EVENTS = [(15, None, 7, T(2025, 1, 20), "email_sent"), (15, None, 7, T(2025, 1, 20), "email_sent"), (16, 15, None, None, "intent")]

#: Rows by query; zero rows of the monthly volume are left out.
EXPECTED = {
    "stg_mortgages": [
        (1, 'A', 'fixed', 'switched', D(2025, 6, 30), D(2025, 3, 10), False),
        (2, 'A', 'fixed', 'open', D(2026, 6, 12), None, False),
        (3, 'B', 'tracker', 'redeemed', D(2026, 1, 31), D(2025, 2, 15), False),
        (4, 'B', 'fixed', 'open', D(2027, 1, 1), D(2025, 5, 1), True),
        (5, 'B', 'fixed', 'open', None, None, False),
        (6, 'A', 'fixed', 'switched', D(2025, 12, 31), D(2025, 12, 31), False),
        (7, None, None, None, None, None, False),
    ],
    "stg_applicants": [
        (1, 1, 10),
        (2, 1, 11),
        (3, 2, 10),
        (4, 1, 10),
        (5, 4, 12),
        (6, 99, 13),
        (7, 6, 14),
        (8, 7, None),
        (9, None, 15),
    ],
    "mortgage_cohorts": [
        (1, 'A', 'fixed', 'switched', D(2025, 6, 30), D(2025, 3, 10), D(2025, 1, 31), D(2025, 1, 1)),
        (2, 'A', 'fixed', 'open', D(2026, 6, 12), None, D(2024, 12, 15), D(2024, 12, 1)),
        (3, 'B', 'tracker', 'redeemed', D(2026, 1, 31), D(2025, 2, 15), D(2025, 1, 10), D(2025, 1, 1)),
        (4, 'B', 'fixed', 'open', D(2027, 1, 1), D(2025, 5, 1), D(2025, 1, 15), D(2025, 1, 1)),
        (5, 'B', 'fixed', 'open', None, None, None, None),
        (6, 'A', 'fixed', 'switched', D(2025, 12, 31), D(2025, 12, 31), None, None),
        (7, None, None, None, None, None, D(2025, 1, 20), D(2025, 1, 1)),
    ],
    "attributed_events": [
        (1, 10, 3, 'email_clicked', D(2025, 2, 1), D(2025, 1, 31), D(2025, 1, 1), 2),
        (1, 10, 3, 'email_clicked', D(2025, 2, 1), D(2025, 1, 31), D(2025, 1, 1), 2),
        (1, 11, 4, 'logged_in', D(2025, 1, 5), D(2025, 1, 31), D(2025, 1, 1), 1),
        (1, 11, 5, 'intent', D(2025, 3, 10), D(2025, 1, 31), D(2025, 1, 1), 3),
        (2, 10, 3, 'email_clicked', D(2025, 2, 1), D(2024, 12, 15), D(2024, 12, 1), 3),
    ],
    "primary_consumer": [
        (1, 10),
        (2, 10),
        (4, 12),
        (6, 14),
        (7, None),
        (99, 13),
    ],
    "mart_cohort_engagement": [
        ('A', D(2024, 12, 1), 1, 0.0, 0.0, 100.0, 100.0, 1, 0, 0, 0, 0, 0.0, 0, 0, 1, 0.0, 0.0),
        ('A', D(2025, 1, 1), 1, 100.0, 100.0, 100.0, 100.0, 1, 1, 0, 0, 1, 100.0, 1, 0, 0, 100.0, 0.0),
        ('B', D(2025, 1, 1), 2, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0, 0.0, 0, 1, 1, 0.0, 50.0),
        (None, D(2025, 1, 1), 1, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0.0, 0.0),
    ],
    "mart_cohort_summary": [
        (D(2024, 12, 1), 1, 0.0, 0.0, 100.0, 100.0, 1, 0, 0, 0, 0, 0.0, 0, 0, 1, 0.0, 0.0),
        (D(2025, 1, 1), 4, 25.0, 25.0, 25.0, 25.0, 1, 1, 0, 0, 1, 25.0, 1, 1, 1, 25.0, 25.0),
    ],
    "table_profile": [
        ('applicants', 'applicant_consumer_id', 'bigint', 9, 3, 8),
        ('applicants', 'applicant_id', 'bigint', 9, 3, 9),
        ('applicants', 'applicant_mortgage_id', 'bigint', 9, 3, 8),
        ('consumer_events', 'event_alias', 'string', 17, 5, 16),
        ('consumer_events', 'event_consumer_id', 'bigint', 17, 5, 15),
        ('consumer_events', 'event_created_date', 'timestamp_ntz', 17, 5, 16),
        ('consumer_events', 'event_id', 'bigint', 17, 5, 17),
        ('consumer_events', 'event_mortgage_id', 'bigint', 17, 5, 8),
        ('mortgages', 'firm_alias', 'string', 7, 6, 6),
        ('mortgages', 'mortgage_closed_date', 'date', 7, 6, 4),
        ('mortgages', 'mortgage_expiry_date', 'date', 7, 6, 5),
        ('mortgages', 'mortgage_id', 'bigint', 7, 6, 7),
        ('mortgages', 'mortgage_state', 'string', 7, 6, 6),
        ('mortgages', 'mortgage_type', 'string', 7, 6, 6),
    ],
    "portfolio_counts": [
        ('firm_alias', 'A', 3),
        ('firm_alias', 'B', 3),
        ('mortgage_state', 'open', 3),
        ('mortgage_state', 'redeemed', 1),
        ('mortgage_state', 'switched', 2),
        ('mortgage_type', 'fixed', 5),
        ('mortgage_type', 'tracker', 1),
    ],
    "expiry_year_by_state": [
        (2025, 0, 2, 0, 0),
        (2026, 1, 0, 1, 0),
        (2027, 1, 0, 0, 0),
    ],
    "monthly_event_volume": [
        (D(2024, 12, 1), 'email_sent', 1),
        (D(2025, 1, 1), 'email_sent', 5),
        (D(2025, 1, 1), 'logged_in', 1),
        (D(2025, 2, 1), 'email_clicked', 2),
        (D(2025, 2, 1), 'email_sent', 1),
        (D(2025, 2, 1), 'intent', 1),
        (D(2025, 2, 1), 'unsubscribed', 1),
        (D(2025, 3, 1), 'Email_Sent', 1),
        (D(2025, 3, 1), 'intent', 1),
        (D(2025, 4, 1), 'intent', 1),
    ],
    "bridge_cardinality": [
        ('consumers_per_mortgage', 0, 1),
        ('consumers_per_mortgage', 1, 4),
        ('consumers_per_mortgage', 2, 1),
        ('mortgages_per_consumer', 0, 1),
        ('mortgages_per_consumer', 1, 4),
        ('mortgages_per_consumer', 2, 1),
    ],
    "null_profile": [
        ('applicants', 'applicant_consumer_id', 1, 11.11111111111111),
        ('applicants', 'applicant_mortgage_id', 1, 11.11111111111111),
        ('consumer_events', 'event_alias', 1, 5.882352941176471),
        ('consumer_events', 'event_consumer_id', 2, 11.764705882352942),
        ('consumer_events', 'event_created_date', 1, 5.882352941176471),
        ('consumer_events', 'event_mortgage_id', 9, 52.94117647058823),
        ('mortgages', 'firm_alias', 1, 14.285714285714286),
        ('mortgages', 'mortgage_closed_date', 3, 42.857142857142854),
        ('mortgages', 'mortgage_expiry_date', 2, 28.571428571428573),
        ('mortgages', 'mortgage_state', 1, 14.285714285714286),
        ('mortgages', 'mortgage_type', 1, 14.285714285714286),
    ],
    "null_rate_by_event_type": [
        ('Email_Sent', 0, 1, 0.0),
        ('email_clicked', 2, 2, 100.0),
        ('email_sent', 0, 7, 0.0),
        ('intent', 4, 4, 100.0),
        ('logged_in', 1, 1, 100.0),
        ('unsubscribed', 1, 1, 100.0),
    ],
    "funnel_conversion": [
        (1, 'email_sent', 'Email sent', 5, 100.0, None, None),
        (2, 'email_clicked', 'Clicked email', 2, 40.0, -60.0, 60.0),
        (3, 'logged_in', 'Logged in', 1, 20.0, -50.0, 50.0),
        (4, 'subtopic_read', 'Read content', 0, 0.0, -100.0, 100.0),
        (5, 'start_review', 'Started review', 0, 0.0, None, 0.0),
        (6, 'intent', 'Showed intent', 1, 20.0, None, 0.0),
    ],
    "funnel_by_lender": [
        ('A', 1, 'email_sent', 2, 100.0),
        ('A', 2, 'email_clicked', 2, 100.0),
        ('A', 3, 'logged_in', 1, 50.0),
        ('A', 4, 'subtopic_read', 0, 0.0),
        ('A', 5, 'start_review', 0, 0.0),
        ('A', 6, 'intent', 1, 50.0),
        ('B', 1, 'email_sent', 2, 100.0),
        ('B', 2, 'email_clicked', 0, 0.0),
        ('B', 3, 'logged_in', 0, 0.0),
        ('B', 4, 'subtopic_read', 0, 0.0),
        ('B', 5, 'start_review', 0, 0.0),
        ('B', 6, 'intent', 0, 0.0),
    ],
    "outcome_by_funnel_stage": [
        (0, 'No engagement', 'open', 1, 50.0),
        (0, 'No engagement', 'redeemed', 0, 0.0),
        (0, 'No engagement', 'switched', 1, 50.0),
        (1, 'Email sent', 'open', 1, 50.0),
        (1, 'Email sent', 'redeemed', 1, 50.0),
        (1, 'Email sent', 'switched', 0, 0.0),
        (2, 'Clicked email', 'open', 1, 100.0),
        (2, 'Clicked email', 'redeemed', 0, 0.0),
        (2, 'Clicked email', 'switched', 0, 0.0),
        (6, 'Showed intent', 'open', 0, 0.0),
        (6, 'Showed intent', 'redeemed', 0, 0.0),
        (6, 'Showed intent', 'switched', 1, 100.0),
    ],
    "intent_switch_rate": [
        (0, 'No intent signal', 0, 4, 0.0),
        (1, 'Showed intent', 2, 3, 66.66666666666667),
    ],
    "days_to_intent_quantiles": [
        (0.5, 57.0, 2),
        (0.9, 72.2, 2),
    ],
    "timing_outcome_rates": [
        ('Month 1', 'Engaged', 1, 100.0, 100.0),
        ('Month 1', 'Not engaged', 4, 25.0, 0.0),
        ('Month 2', 'Engaged', 1, 100.0, 100.0),
        ('Month 2', 'Not engaged', 4, 25.0, 0.0),
        ('Month 3', 'Engaged', 1, 0.0, 0.0),
        ('Month 3', 'Not engaged', 4, 50.0, 25.0),
    ],
    "first_engagement_month_outcomes": [
        (0, 3, 1, 0, 1, 1, 33.333333333333336, 0.0, 33.333333333333336),
        (1, 1, 1, 1, 0, 0, 100.0, 100.0, 0.0),
        (2, 0, 0, 0, 0, 0, None, None, None),
        (3, 1, 0, 0, 0, 1, 0.0, 0.0, 0.0),
    ],
    "email_reach_profile": [
        ('A', 'fixed', True, 3, 2, 66.7),
        ('B', 'fixed', False, 1, 0, 0.0),
        ('B', 'fixed', True, 1, 1, 100.0),
        ('B', 'tracker', False, 1, 1, 100.0),
        (None, None, True, 1, 1, 100.0),
    ],
}


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("book")
    tables = {
        "mortgages": ([*MORTGAGES, UNKNOWN_MORTGAGE], MORTGAGES_SCHEMA),
        "applicants": ([*APPLICANTS, *HALF_LINKS], APPLICANTS_SCHEMA),
        "consumer_events": ([*EVENTS, *MORE_EVENTS], EVENTS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def _close(row: tuple) -> tuple:
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("name", EXPECTED)
def test_whole_result(spark, book, name):
    rows = sorted(map(tuple, getattr(jobs, name)(spark, book).collect()), key=repr)
    if name == "monthly_event_volume":
        rows = [r for r in rows if r[-1]]
    assert rows == [_close(r) for r in EXPECTED[name]]


def test_histogram_keeps_empty_bins(spark, book):
    rows = {r["bin"]: (r["bin_start"], r["bin_end"], r["mortgages"]) for r in jobs.days_to_intent_histogram(spark, book).collect()}
    assert len(rows) == 40 and sum(r[2] for r in rows.values()) == 2  # 38 and 76 days
    assert rows[0] == (38, pytest.approx(38.95), 1) and rows[39] == (pytest.approx(75.05), pytest.approx(76), 1)


def test_rate_matrix_needs_ten_mortgages(spark):
    rows = [(1, dt.date(2025, 2, 1 + i), int(i < 3), int(i < 2), int(i < 5)) for i in range(10)]
    rows += [(1, dt.date(2025, 3, 1), 1, 1, 1)] * 9 + [(0, None, 1, 1, 0)] * 20
    base = spark.createDataFrame(rows, "in_cohort int, first_email_date date, had_intent int, is_switched int, reached_email_clicked int")
    got = [_close(tuple(r)) for r in signals.cohort_rate_matrix(base).collect()]
    assert got == [(dt.date(2025, 2, 1), "Feb 2025", 10, 30.0, 20.0, 50.0)]
