"""Distributed ranking by one column, without a single-partition window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.session import shared_dir


def global_rank(df: DataFrame, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ascending ``order_col`` order (values assumed distinct).

    Rows are range-partitioned on the column and sorted inside each partition, so partition ``i``
    holds only values below those of partition ``i + 1``. A row's rank is its position inside its
    partition plus the number of rows in all earlier partitions. Only the per-partition sizes (one
    row per partition) pass through a global window. The partitioned rows are checkpointed once, so
    the sizes and the positions come from the same partitioning.
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    ranged = (
        df.repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    position = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, position + F.col("_offset") + 1)
        .drop("_pid", "_pos", "_offset")
    )
