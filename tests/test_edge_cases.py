"""Expected values on the hand-built book, under all three rule sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortscope.operators import profiling as P
from cohortscope.operators import quality as Q
from cohortscope.operators import signals as SG
from cohortscope.operators.attribution import last_email_attribution, skewed_consumer_report
from cohortscope.operators.outreach import lender_cohort_switch_trend
from cohortscope.plans.models import Models
from cohortscope.sources import STATE_CHANGES_SCHEMA
from tests.fixtures import edge_sources


def _by_id(df, *cols):
    return {r["mortgage_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_model_rules_detail(spark):
    m = Models(edge_sources(spark))
    got = _by_id(
        m.mart_mortgage_detail,
        "cohort_month", "engaged_month_1", "engaged_month_2", "engaged_month_3", "had_intent",
        "funnel_stage_reached", "days_to_intent", "days_to_close", "intent_before_close",
    )
    assert got == {
        1: (dt.date(2025, 1, 1), 1, 1, 1, 1, 6, 38, 38, 1),
        2: (dt.date(2024, 12, 1), 0, 0, 1, 0, 2, None, None, 0),
        3: (dt.date(2025, 1, 1), 0, 0, 0, 0, 0, None, 36, 0),
        4: (dt.date(2025, 1, 1), 0, 0, 0, 0, 1, 76, 106, 1),
    }


def test_model_rules_funnel_labels(spark):
    m = Models(edge_sources(spark))
    labels = _by_id(m.engagement_funnel, "funnel_stage_label", "reached_email_sent")
    assert labels == {1: ("intent", 1), 2: ("email_clicked", 1), 3: ("no_engagement", 0), 4: ("email_sent", 1)}


def test_adhoc_rules(spark):
    m = Models(edge_sources(spark))
    report = {(r["lender"], r["cohort_month"]): r for r in m.cohort_outcome_report.collect()}
    # mortgage 6 joins cohort 2025-03 with every flag 0; mortgage 4 engages in month 2
    assert report[("A", dt.date(2025, 3, 1))]["total_mortgages"] == 1
    assert report[("A", dt.date(2025, 3, 1))]["engagement_rate_m1_to_m3"] == 0.0
    b_jan = report[("B", dt.date(2025, 1, 1))]
    assert b_jan["total_mortgages"] == 2
    assert b_jan["engagement_rate_m2"] == 50.0
    assert b_jan["engagement_rate_m1"] == 0.0


def test_notebook_rules(spark):
    m = Models(edge_sources(spark))
    base = _by_id(m.signal_base, "funnel_stage_reached", "had_intent", "in_cohort")
    assert {k: v[0] for k, v in base.items()} == {1: 6, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0}
    assert {k for k, v in base.items() if v[1] == 1} == {1, 4, 6}
    timing = _by_id(m.engagement_timing_flags, "engaged_m1", "engaged_m2", "engaged_m3")
    assert timing[1] == (1, 1, 0)
    waterfall = [r["mortgage_count"] for r in SG.universe_waterfall(m.signal_base, m.sources.events).orderBy("step").collect()]
    assert waterfall == [6, 4, 4, 4, 3, 2]
    status = {r["expiry_status"]: (r["open_mortgages"], r["flagged_mortgages"]) for r in SG.open_expiry_status(m.stg_mortgages).collect()}
    assert status == {SG.POST_EXPIRY: (1, 1), SG.PRE_EXPIRY: (2, 1)}
    odds = SG.intent_odds_ratio(m.signal_base).first()
    assert odds["rate_without_intent"] == 0.0 and odds["odds_ratio"] is None


def test_quality_counts(spark):
    s = edge_sources(spark)
    m = Models(s)
    assert Q.dq_open_with_closed_date(s.mortgages).count() == 1
    assert Q.dq_engagement_no_mortgage(P.alias_counts(s.events)).agg(F.sum("alias_count")).first()[0] == 6
    assert m.stg_events.filter("dq_engagement_no_mortgage").count() == 7
    assert Q.dq_mortgages_without_consumer(s.mortgages, s.applicants).first()[0] == 2
    assert Q.dq_closed_before_expiry(s.mortgages).first()[0] == 3
    assert Q.dq_alias_format(P.alias_counts(s.events)).first()["total_hyphenated"] == 3
    assert Q.dq_multi_mortgage_consumers(s.applicants).first()[0] == 1
    orphan = Q.dq_orphan_impact(s.mortgages, s.applicants, s.events).first()
    assert (orphan["orphan_applicants"], orphan["orphan_consumers_with_engagement"]) == (1, 1)
    nulls = {(r["model"], r["column_name"]): r["null_rows"] for r in Q.not_null_checks(m.model).collect()}
    assert nulls[("stg_events", "event_alias")] == 1
    orphans = Q.relationship_checks(m.model).filter("model = 'stg_applicants'").collect()
    assert [(r["mortgage_id"], r["child_rows"]) for r in orphans] == [(99, 1)]
    early = Q.check_no_engagement_before_first_email(m.stg_events, m.stg_applicants, m.mortgage_cohorts).collect()
    assert [(r["mortgage_id"], r["event_id"]) for r in early] == [(1, 4)]


def test_profiles_on_edge_book(spark):
    s = edge_sources(spark)
    volume = {r["event_alias"]: (r["event_count"], r["sort_order"]) for r in P.event_volume(P.alias_counts(s.events)).collect()}
    assert volume["email_sent"] == (5, 1)
    assert volume["intent"] == (3, 6)
    assert volume["Email_Sent"][1] == 7 and volume["unsubscribed"][1] == 8
    assert None not in volume


def test_lender_outcomes_total_row_on_empty_cohort(spark):
    from cohortscope.operators.marts import lender_outcomes

    empty = spark.createDataFrame([], "mortgage_id long, lender string, mortgage_state string")
    rows = lender_outcomes(empty).collect()
    assert [(r["lender"], r["is_total"], r["total_mortgages"], r["switch_rate"]) for r in rows] == [(None, True, 0, None)]


def test_last_email_attribution(spark):
    s, m = edge_sources(spark), Models(edge_sources(spark))
    got = {r["event_id"]: (r["mortgage_id"], r["days_since_email"]) for r in last_email_attribution(s.events, m.stg_applicants, m.stg_mortgages).collect()}
    assert got == {
        3: (1, 1),  # emailed about 2 in December and 1 the day before
        4: (None, None),  # the joint applicant acted before any email
        5: (1, 18),  # emails went to the other applicant
        10: (4, 76),
        11: (None, None),  # linked to a missing mortgage only
        13: (None, None),  # 'Email-Sent' is no email under exact case
    }


def test_shared_consumers(spark):
    m = Models(edge_sources(spark))
    report = skewed_consumer_report(m.stg_events, m.stg_applicants, m.mortgage_cohorts)
    got = {r["consumer_id"]: tuple(r)[1:] for r in report.collect()}
    # the repeated link credits the click of consumer 10 to mortgage 1 twice, and once to mortgage 2
    assert got == {
        10: (4, 2, 3, True), 11: (2, 1, 2, False), 12: (4, 1, 0, False), 13: (1, 1, 0, False), 14: (2, 1, 0, False), 20: (1, 0, 0, False),
    }


def test_cohort_outcomes_mature(spark):
    day = dt.date
    changes = [
        (1, 1, "switched", day(2025, 2, 28)),  # counts from that month end on
        (2, 1, "open", day(2025, 3, 5)),
        (3, 1, "redeemed", day(2025, 3, 5)),  # entered later on the same day
        (4, 3, None, day(2026, 6, 1)),  # no known state
        (5, 4, "switched", day(2026, 6, 13)),  # after the last date
        (6, None, "switched", day(2025, 1, 1)),
        (7, 3, "switched", None),
    ]
    log = spark.createDataFrame(changes, STATE_CHANGES_SCHEMA)
    trend = lender_cohort_switch_trend(Models(edge_sources(spark)).mortgage_cohorts, log)
    rows = {(r["lender"], r["cohort_month"], r["as_of_date"]): tuple(r)[3:9] for r in trend.collect()}
    january = day(2025, 1, 1)
    assert rows["A", january, day(2025, 1, 31)] == (1, 1, 0, 0, 1, 1)
    assert rows["A", january, day(2025, 2, 28)] == (2, 1, 1, 0, 0, 0)
    assert rows["A", january, day(2025, 3, 31)] == (3, 1, 0, 1, 0, 0)
    assert rows["B", january, day(2026, 5, 31)] == (17, 2, 0, 0, 2, 1)
    assert rows["B", january, day(2026, 6, 12)] == (18, 2, 0, 0, 1, 1)
    assert len(rows) == 2 * 18 + 19
