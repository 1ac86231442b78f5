"""Plans stay inside the JVM: no Python UDFs and no Cartesian products."""

from __future__ import annotations

import pytest

from cohortscope.operators.reference_sql import available
from cohortscope.plans import jobs

WRITING_JOBS = {"seed_load", "model_build", "publish_staged_events", "quality_report", "client_headline_figures"}
PLANNED = [n for n in available() if hasattr(jobs, n) and n not in WRITING_JOBS] + ["approx_days_to_intent_quantiles"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_cartesian_steps(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = jobs.first_email(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "event_consumer_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(event_mortgage_id)" in plan
