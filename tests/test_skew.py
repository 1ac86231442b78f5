"""A busy consumer's events are dealt to several tasks by adaptive execution."""

from __future__ import annotations

from cohortscope.operators.quality import check_no_engagement_before_first_email
from cohortscope.plans.models import Models


def test_hot_consumer_partition_is_split(spark, sf001):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    models = Models.from_dir(spark, sf001)
    events = models.stg_events.repartition(8)  # a partition is split between the tasks that wrote it
    expected = check_no_engagement_before_first_email(events, models.stg_applicants, models.mortgage_cohorts).count()
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = check_no_engagement_before_first_email(events, models.stg_applicants, models.mortgage_cohorts)
        assert len(joined.collect()) == expected
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
