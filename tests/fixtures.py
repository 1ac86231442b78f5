"""A small hand-built book with one row per edge case. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cohortscope.sources import APPLICANTS_SCHEMA, EVENTS_SCHEMA, MORTGAGES_SCHEMA, Sources

D = dt.date


def T(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d)


MORTGAGES = [
    (1, "A", "fixed", "switched", D(2025, 6, 30), D(2025, 3, 10)),  # two applicants
    (2, "A", "fixed", "open", D(2026, 6, 12), None),  # shares a consumer; expires on the as-of date
    (3, "B", "tracker", "redeemed", D(2026, 1, 31), D(2025, 2, 15)),  # emailed, no applicant
    (4, "B", "fixed", "open", D(2027, 1, 1), D(2025, 5, 1)),  # open with a close date
    (5, "B", "fixed", "open", None, None),  # never emailed; null expiry
    (6, "A", "fixed", "switched", D(2025, 12, 31), D(2025, 12, 31)),  # cohort only when case-blind
]

APPLICANTS = [
    (1, 1, 10),  # primary applicant
    (2, 1, 11),  # joint applicant
    (3, 2, 10),  # consumer with two mortgages
    (4, 1, 10),  # repeated link
    (5, 4, 12),
    (6, 99, 13),  # orphan
    (7, 6, 14),
]

EVENTS = [
    (1, 10, 1, T(2025, 1, 31), "email-sent"),  # hyphen; last day of the month
    (2, 10, 1, T(2025, 2, 20), "email_sent"),  # not the first email
    (3, 10, None, T(2025, 2, 1), "email-clicked"),  # month 2 of mortgage 1, month 3 of mortgage 2
    (4, 11, None, T(2025, 1, 5), "logged_in"),  # before the email, still month 1
    (5, 11, None, T(2025, 3, 10), "intent"),  # on the close date
    (6, 10, 2, T(2024, 12, 15), "email_sent"),  # window crosses a year
    (7, 20, 3, T(2025, 1, 10), "email_sent"),  # consumer not in the bridge
    (8, 12, 4, T(2025, 1, 15), "email_sent"),
    (9, 12, None, T(2025, 2, 3), "unsubscribed"),  # unknown alias
    (10, 12, None, T(2025, 4, 1), "intent"),  # month 4
    (11, 13, None, T(2025, 2, 2), "email_clicked"),  # orphan's event
    (12, 14, 6, T(2025, 3, 1), "Email-Sent"),  # mixed case
    (13, 14, None, T(2025, 2, 20), "intent"),  # month 0 under case-blind rules
    (14, 12, None, T(2025, 1, 20), None),  # null alias
]


def edge_sources(spark) -> Sources:
    return Sources(
        mortgages=spark.createDataFrame(MORTGAGES, MORTGAGES_SCHEMA),
        applicants=spark.createDataFrame(APPLICANTS, APPLICANTS_SCHEMA),
        events=spark.createDataFrame(EVENTS, EVENTS_SCHEMA),
    )
