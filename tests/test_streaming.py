"""Stream jobs end equal to their batch counterparts, take late rows, and resume without repeats.

Events are the made-up rows of the edge fixture, landed as several files, plus a late email.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortscope.operators.cohorts import first_email
from cohortscope.operators.profiling import alias_counts, monthly_event_volume
from cohortscope.operators.staging import stg_events
from cohortscope.plans.models import Models
from cohortscope.sources import EVENTS_SCHEMA, Sources
from cohortscope.streaming import events as streams
from cohortscope.streaming.alerts import stream_intent_alerts
from cohortscope.streaming.reminders import stream_unanswered_emails
from cohortscope.streaming.incremental import incremental_mortgage_detail, stream_engagement_spine
from cohortscope.streaming.tables import put_batch, read_batches
from cohortscope.streaming.visits import stream_visits
from tests.fixtures import EVENTS, edge_sources

# an email for mortgage 1 dated before its current first email, arriving last
LATE_EMAIL = (15, 11, 1, dt.datetime(2025, 1, 20), "email_sent")
ALL_EVENTS = [*EVENTS, LATE_EMAIL]


def _land(spark, landing, batches):
    for rows in batches:
        spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))


def _batches():
    return [EVENTS[:5], EVENTS[5:10], [*EVENTS[10:], LATE_EMAIL]]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_stg_events_equals_batch_and_resumes(spark, tmp_path):
    landing, table, cp = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "cp")
    batches = _batches()
    _land(spark, landing, batches[:2])
    streams.stream_stg_events(spark, str(landing), table, cp)
    _land(spark, landing, batches[2:])
    out = streams.stream_stg_events(spark, str(landing), table, cp)
    expected = stg_events(spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA))
    assert _rows(out) == _rows(expected.select(*out.columns))


def test_stream_first_email_takes_late_earlier_email(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, landing, _batches())
    out = streams.stream_first_email(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "cp"))
    got = {r["mortgage_id"]: r["first_email_date"] for r in out.collect()}
    assert got[1] == dt.date(2025, 1, 20)
    expected = first_email(stg_events(spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA)))
    assert _rows(out) == _rows(expected)


def test_stream_monthly_volume_equals_nonzero_batch_counts(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, landing, _batches())
    out = streams.stream_monthly_event_volume(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "cp"))
    batch = monthly_event_volume(alias_counts(spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA))).filter("event_count > 0")
    assert _rows(out) == _rows(batch)


def test_stream_validation_quarantines_null_alias_and_timestamp(spark, tmp_path):
    landing = tmp_path / "landing"
    no_time = (16, 12, None, None, "logged_in")
    _land(spark, landing, [*_batches(), [no_time]])
    out = streams.stream_event_validation(
        spark, str(landing), str(tmp_path / "q"), str(tmp_path / "s"), str(tmp_path / "cp")
    )
    assert sorted((r["event_id"], r["reason"]) for r in out.collect()) == [(14, "null_alias"), (16, "null_timestamp")]
    staged = spark.read.parquet(str(tmp_path / "s"))
    assert staged.count() == len(ALL_EVENTS) - 1


def test_incremental_detail_equals_batch_mart(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(spark, landing, _batches())
    base = edge_sources(spark)
    out = incremental_mortgage_detail(spark, base, str(landing), str(tmp_path / "work"))
    full = Models(Sources(base.mortgages, base.applicants, spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA)))
    assert _rows(out) == _rows(full.mart_mortgage_detail.select(*out.columns))
    assert out.groupBy("mortgage_id").count().filter("count > 1").count() == 0


def test_incremental_detail_adds_only_rows_of_the_cohort(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    _land(spark, landing, _batches())
    incremental_mortgage_detail(spark, edge_sources(spark), str(landing), work)
    assert spark.read.parquet(f"{work}/detail").filter("first_email_date IS NULL").count() == 0


def test_incremental_detail_without_consumer_activity(spark, tmp_path):
    # a made-up email whose consumer is missing: the mortgage joins the cohort with zero flags
    landing = tmp_path / "landing"
    _land(spark, landing, [[(1, None, 4, dt.datetime(2025, 1, 15), "email_sent")]])
    out = incremental_mortgage_detail(spark, edge_sources(spark), str(landing), str(tmp_path / "work"))
    rows = out.collect()
    assert [(r["mortgage_id"], r["funnel_stage_reached"], r["engaged_m1_to_m3"]) for r in rows] == [(4, 0, 0)]


def test_stateful_streams_resume_without_double_counting(spark, tmp_path):
    landing = tmp_path / "landing"
    batches = _batches()
    _land(spark, landing, batches[:2])
    table, cp = str(tmp_path / "t"), str(tmp_path / "cp")
    streams.stream_monthly_event_volume(spark, str(landing), table, cp)
    _land(spark, landing, batches[2:])
    out = streams.stream_monthly_event_volume(spark, str(landing), table, cp)
    batch = monthly_event_volume(alias_counts(spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA))).filter("event_count > 0")
    assert _rows(out) == _rows(batch)


def test_incremental_detail_resumes(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    batches = _batches()
    base = edge_sources(spark)
    _land(spark, landing, batches[:1])
    incremental_mortgage_detail(spark, base, str(landing), work)
    _land(spark, landing, batches[1:])
    out = incremental_mortgage_detail(spark, base, str(landing), work)
    full = Models(Sources(base.mortgages, base.applicants, spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA)))
    assert _rows(out) == _rows(full.mart_mortgage_detail.select(*out.columns))


def test_incremental_detail_follows_new_links_and_states(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    base, events = edge_sources(spark), spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA)
    _land(spark, landing, _batches())
    incremental_mortgage_detail(spark, base, str(landing), work)
    # made up for the test: every mortgage closes and every consumer joins mortgage 1, without a new event
    closed = base.mortgages.withColumn("mortgage_state", F.lit("redeemed"))
    joint = base.applicants.withColumns({"applicant_id": F.col("applicant_id") + 1000, "applicant_mortgage_id": F.lit(1).cast("long")})
    later = Sources(closed, base.applicants.union(joint), events)
    out = incremental_mortgage_detail(spark, later, str(landing), work)
    assert _rows(out) == _rows(Models(later).mart_mortgage_detail.select(*out.columns))


def test_batch_that_runs_again_replaces_itself(spark, tmp_path):
    path, schema = str(tmp_path / "table"), "k long, v long"
    assert read_batches(spark, path, schema).collect() == []
    for batch, row in ((0, (1, 10)), (1, (1, 20)), (1, (1, 21))):
        put_batch(spark.createDataFrame([row], schema), path, batch)
    assert _rows(read_batches(spark, path, schema)) == [(1, 10, 0), (1, 21, 1)]


def test_incremental_detail_follows_moved_dates_and_deleted_mortgages(spark, tmp_path):
    landing, work, base = tmp_path / "landing", str(tmp_path / "work"), edge_sources(spark)
    events = spark.createDataFrame(ALL_EVENTS, EVENTS_SCHEMA)
    _land(spark, landing, [ALL_EVENTS])
    # made up for the test: an open mortgage's expiry date turns out to be its close date, and mortgage 3 is deleted
    dated = F.when(F.col("mortgage_id") == 2, F.col("mortgage_expiry_date")).otherwise(F.col("mortgage_closed_date"))
    kept = F.when(F.col("mortgage_id") != 2, F.col("mortgage_expiry_date"))
    later = base.mortgages.withColumns({"mortgage_closed_date": dated, "mortgage_expiry_date": kept}).where("mortgage_id <> 3")
    for mortgages in (base.mortgages, later, base.mortgages):
        out = incremental_mortgage_detail(spark, Sources(mortgages, base.applicants, events), str(landing), work)
        assert _rows(out) == _rows(Models(Sources(mortgages, base.applicants, events)).mart_mortgage_detail.select(*out.columns))


def test_engagement_spine_follows_late_email_and_resumes(spark, tmp_path):
    landing, work, base = tmp_path / "landing", str(tmp_path / "work"), edge_sources(spark)
    seen = []
    for batch in (ALL_EVENTS[:9], ALL_EVENTS[9:]):
        _land(spark, landing, [batch])
        seen += batch
        out = stream_engagement_spine(spark, base, str(landing), work)
        full = Models(Sources(base.mortgages, base.applicants, spark.createDataFrame(seen, EVENTS_SCHEMA)))
        assert _rows(out) == _rows(full.engagement_spine.select(*out.columns))


def test_intent_alerts_once_per_event_and_open_mortgage(spark, tmp_path):
    landing, base = tmp_path / "landing", edge_sources(spark)
    # made up for the test: consumer 10 shows intent, and a copy of the event arrives in a later run
    intent = (20, 10, None, dt.datetime(2025, 5, 5), "intent")
    for batches in (_batches(), [[intent]], [[intent]]):
        _land(spark, landing, batches)
        out = stream_intent_alerts(spark, base, str(landing), str(tmp_path / "t"), str(tmp_path / "cp"))
    assert _rows(out) == [
        (10, 4, 12, dt.date(2025, 4, 1), "B", dt.date(2027, 1, 1)),
        (20, 2, 10, dt.date(2025, 5, 5), "A", dt.date(2026, 6, 12)),
    ]


def _at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, minute, second)


def test_unanswered_emails_follow_late_clicks_and_emails(spark, tmp_path):
    # made up for the test: consumer 1 clicks exactly a week later, consumer 2 a second too late, consumer 3 at once
    emails = [(1, 1, 5, _at(1), "email-sent"), (2, 2, None, _at(1), "email_sent"), (3, 3, 5, _at(1), "email_sent"), (4, 4, 5, _at(9), "email_sent")]
    clicks = [(5, 2, None, _at(8, 0, 0, 1), "email_clicked"), (6, 3, None, _at(1), "email_clicked"), (7, 9, None, _at(15), "logged_in")]
    late = [(8, 1, None, _at(8), "email-clicked"), (1, 1, 5, _at(1), "email-sent"), (9, 2, 5, _at(3), "email_sent")]
    second, third, first = (2, 2, None, _at(1)), (3, 3, 5, _at(1)), (1, 1, 5, _at(1))
    seen = []
    for batches, expected in (([emails, clicks], [first, second, third]), ([late], [second, third])):
        _land(spark, tmp_path / "landing", batches)
        seen = _rows(stream_unanswered_emails(spark, str(tmp_path / "landing"), str(tmp_path / "work")))
        assert seen == sorted(expected, key=repr)


def test_visits_grow_and_join_with_late_events(spark, tmp_path):
    # made up for the test: 29 minutes go on with a visit, 30 end it, and a visit can pass midnight
    first = [(1, 1, None, _at(1, 10), "logged_in"), (2, 1, None, _at(1, 10, 29), "intent"), (3, 1, None, _at(1, 10, 59), "intent"), (4, 2, None, _at(1, 23, 50), "intent")]
    late = [(5, 1, None, _at(1, 10, 40), "email-clicked"), (1, 1, None, _at(1, 10), "logged_in"), (6, 2, None, _at(2, 0, 10), "intent"), (4, 2, None, _at(2, 0, 15), "intent"), (7, 2, None, _at(2, 0, 20), "page_view")]
    steps = (
        (first, [(1, _at(1, 10), _at(1, 10, 29), 2), (1, _at(1, 10, 59), _at(1, 10, 59), 1), (2, _at(1, 23, 50), _at(1, 23, 50), 1)]),
        (late, [(1, _at(1, 10), _at(1, 10, 59), 4), (2, _at(1, 23, 50), _at(2, 0, 15), 2)]),  # event 4 came again at another time
    )
    for rows, expected in steps:
        _land(spark, tmp_path / "landing", [rows])
        assert _rows(stream_visits(spark, str(tmp_path / "landing"), str(tmp_path / "work"))) == expected
