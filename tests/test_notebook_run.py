"""The whole signals run writes tables equal to the individually computed queries."""

from __future__ import annotations

from cohortscope.plans import jobs
from cohortscope.plans.build import signal_notebook

# tables whose values are fully determined (the regression is compared within tolerance elsewhere)
EXACT_TABLES = (
    "signal_base", "universe_waterfall", "funnel_conversion", "funnel_by_lender", "open_expiry_status",
    "outcome_by_funnel_stage", "intent_switch_rate", "intent_odds_ratio", "days_to_intent_histogram",
    "days_to_intent_quantiles", "cohort_rate_matrix", "engagement_timing_flags", "timing_outcome_rates",
    "table_profile", "portfolio_counts", "event_volume", "monthly_event_volume", "bridge_cardinality",
    "null_profile", "dq_orphan_impact", "dq_alias_format",
)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_written_tables_equal_direct_queries(spark, sf0001, tmp_path):
    out = str(tmp_path / "signals")
    counts = {r["table_name"]: r["row_count"] for r in signal_notebook(spark, sf0001, out).collect()}
    assert "switch_logistic_regression" in counts
    for name in EXACT_TABLES:
        written = spark.read.parquet(f"{out}/{name}")
        direct = getattr(jobs, name)(spark, sf0001)
        assert counts[name] == written.count()
        assert _rows(written.select(*direct.columns)) == _rows(direct), name
