"""The warehouse refresh from CSV seeds. All values are made up for the test."""

from __future__ import annotations

import pytest

from cohortscope.plans.build import load_csv_seeds, open_warehouse, warehouse_refresh

MORTGAGES = '''mortgage_id,firm_alias,mortgage_type,mortgage_state,mortgage_expiry_date,mortgage_closed_date
1," A ""b""
c",fixed,open,2026-01-31,
2,,fixed,odd,,2025-02-01
'''
APPLICANTS = "applicant_id,applicant_mortgage_id,applicant_consumer_id\n1,1,10\n"
EVENTS = "event_id,event_consumer_id,event_mortgage_id,event_created_date,event_alias\n1,10,1,2025-01-05 10:00:00,email-sent\n"


def _seeds(folder, mortgages=MORTGAGES):
    for name, text in (("mortgages", mortgages), ("applicants", APPLICANTS), ("consumer_events", EVENTS)):
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def test_refresh_from_csv_twice(spark, tmp_path):
    seeds, out = _seeds(tmp_path), str(tmp_path / "warehouse")
    first, again = (sorted(map(tuple, warehouse_refresh(spark, seeds, out).collect())) for _ in range(2))
    assert first == again
    assert len(first) == 12 and sum(r[3] for r in first) == 25
    assert ("mortgages", "seed", 2, 0, 0) in first
    assert next(r for r in first if r[0] == "stg_mortgages")[4] == 1  # one unknown state
    later = spark.newSession()
    open_warehouse(later, out)
    assert [r[0] for r in later.sql("SELECT firm_alias FROM mortgages ORDER BY mortgage_id").collect()] == [' A "b"\nc', None]
    assert later.table("mart_mortgage_detail").count() == 1


@pytest.mark.parametrize("change", [("firm_alias", "lender_name"), ("2026-01-31", "soon")])
def test_missing_column_or_bad_value_stops_the_load(spark, tmp_path, change):
    with pytest.raises(Exception):
        load_csv_seeds(spark, _seeds(tmp_path, MORTGAGES.replace(*change)), str(tmp_path / "out"))
