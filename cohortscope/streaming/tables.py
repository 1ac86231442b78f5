"""Tables that streams add to, batch by batch.

Each micro-batch writes its rows, reduced to what readers need, into a partition of its own in a plain
Parquet table, and readers reduce the rows of all batches per key. A batch that runs again after a stop
replaces its own partition, so nothing is lost or counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def put_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write the rows of one batch, in place of what an earlier attempt at it wrote."""
    tagged = rows.withColumn(BATCH, F.lit(batch).cast("long"))
    tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, each with its ``batch``; empty before the first one."""
    try:
        return spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} long")


def next_batch(spark: SparkSession, path: str, schema: str) -> int:
    """A number above those of all batches in a table."""
    last = read_batches(spark, path, schema).agg(F.max(BATCH)).first()[0]
    return 0 if last is None else last + 1
