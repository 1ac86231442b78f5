"""Session defaults and the shared working folder.

Large joins and aggregates rely on adaptive query execution: it coalesces small shuffle
partitions, switches joins to broadcast only when a side's measured size is below the threshold,
and splits skewed join partitions (one consumer can hold a large share of all events). Stream
state lives in RocksDB, so keyed state larger than memory spills to local disk and is checkpointed
incrementally.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # delete checkpoint files once the checkpointed data is no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cohortscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh temporary folder, set as its checkpoint
    directory so that later calls agree.
    """
    sc = spark.sparkContext
    # The configured folder is stable across sessions (so reruns replace published tables); the
    # context's checkpoint directory is a per-application subfolder of it.
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="cohortscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])
