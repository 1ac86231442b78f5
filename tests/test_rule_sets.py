"""Where the rule sets disagree about the made-up mortgages of the edge book."""

from __future__ import annotations

import datetime as dt

from cohortscope.operators.rule_sets import rule_set_differences
from cohortscope.plans.models import Models
from tests.fixtures import edge_sources

JAN, MAR = dt.date(2025, 1, 1), dt.date(2025, 3, 1)


def test_only_mortgages_treated_differently_are_listed(spark):
    m = Models(edge_sources(spark))
    found = rule_set_differences(m.stg_mortgages, m.stg_applicants, m.stg_events, m.activity)
    assert sorted(map(tuple, found.collect())) == [
        (4, "B", JAN, JAN, 0, 1, 0, 0, 0, 1),  # an unknown alias in month 2, an intent in month 4
        (6, "A", None, MAR, None, 0, None, None, 0, None),  # its email's alias is in mixed case
    ]
