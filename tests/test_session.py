"""The shared working folder follows the session's checkpoint setting."""

from __future__ import annotations

from cohortscope.session import shared_dir


def test_shared_dir_sits_under_the_checkpoint_setting(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = shared_dir(spark, "cohortscope", "models")
    assert path.endswith("/cohortscope/models")
    assert path.startswith(base.rstrip("/"))
    assert spark.sparkContext.getCheckpointDir()
