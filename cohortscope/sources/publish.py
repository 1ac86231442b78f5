"""Publishing a result under a name, optionally materialised as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_model(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` queryable as ``name``.

    Without a path this registers a temporary view, like a warehouse view. With a path the rows
    are written once (replacing earlier contents) and the view reads the written files, so later
    readers neither recompute the plan nor depend on its lineage.
    """
    if path is None:
        df.createOrReplaceTempView(name)
        return df
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # Replace the whole folder, whatever the session's partition overwrite mode.
    writer.option("partitionOverwriteMode", "static").parquet(path)
    # Read back with the written schema: an empty result leaves no data files to infer it from.
    published = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    published.createOrReplaceTempView(name)
    return published


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`publish_model`."""
    return spark.read.parquet(path)
