"""Seed loading with declared schemas and publishing round trips."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cohortscope.plans.build import seed_load
from cohortscope.sources import MORTGAGES_SCHEMA, load_seed_csv, publish_model
from tests.fixtures import edge_sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_seed_round_trip(spark, tmp_path):
    src = edge_sources(spark)
    for name, df in (("mortgages", src.mortgages), ("applicants", src.applicants), ("consumer_events", src.events)):
        df.coalesce(1).write.option("header", "true").csv(str(tmp_path / f"{name}.csv"))
    counts = {r["table_name"]: r["row_count"] for r in seed_load(spark, str(tmp_path), fmt="csv").collect()}
    assert counts == {"mortgages": 6, "applicants": 7, "consumer_events": 14}
    assert _rows(spark.table("consumer_events")) == _rows(src.events)
    assert _rows(spark.table("mortgages")) == _rows(src.mortgages)


def test_csv_seed_rejects_malformed_values(spark, tmp_path):
    # a made-up seed file whose expiry date cannot be parsed
    path = tmp_path / "bad.csv"
    path.write_text(
        "mortgage_id,firm_alias,mortgage_type,mortgage_state,mortgage_expiry_date,mortgage_closed_date\n"
        "1,A,fixed,open,not-a-date,\n"
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        df = load_seed_csv(spark, str(path), MORTGAGES_SCHEMA)
        df.select(*df.columns).collect()


def test_publish_round_trip(spark, tmp_path):
    src = edge_sources(spark)
    out = publish_model(src.events, "edge_events", str(tmp_path / "events"))
    assert _rows(out) == _rows(src.events)
    again = publish_model(src.events, "edge_events", str(tmp_path / "events"))
    assert again.count() == src.events.count()


def test_parquet_seed_rejects_wrong_types(spark, tmp_path):
    # made-up sources where the mortgage id was exported as text
    src = edge_sources(spark)
    src.mortgages.withColumn("mortgage_id", src.mortgages["mortgage_id"].cast("string")).write.parquet(
        str(tmp_path / "mortgages.parquet")
    )
    src.applicants.write.parquet(str(tmp_path / "applicants.parquet"))
    src.events.write.parquet(str(tmp_path / "consumer_events.parquet"))
    with pytest.raises((Py4JJavaError, PySparkException)):
        seed_load(spark, str(tmp_path)).collect()
