"""Shared steps of the near-duplicate operators: connected components and all-pairs comparison in bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.session import shared_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no earlier step."""
    shared_dir(df.sparkSession)  # sets the folder where a local session has none
    return df.checkpoint()


def renewed(df: DataFrame) -> DataFrame:
    """``df`` with columns that Spark tells apart from those it was made of, as grouping it with its own source needs."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _size(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds two long columns ``u`` and ``v``; direction, repeats and self-loops do not
    matter. Alternates two star steps: each node hangs its larger neighbours on its smallest
    neighbour, then its smaller ones, until only stars remain (a logarithmic number of rounds).
    Minimums are pre-aggregated and written before the join that uses them, so adaptive execution
    can split the rows of a node with very many neighbours. Returns ``node`` and ``component``.
    """
    nodes = edges.where("u IS NOT NULL AND v IS NOT NULL")
    nodes = kept(nodes.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    loops, edges = nodes.where("u = v"), nodes.where("u <> v")
    before = None
    while (now := _size(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = kept(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")))
        edges = kept(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = kept(edges.groupBy("u").agg(F.min("v").alias("m")))
        hung = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = kept(hung.union(low.select("u", F.col("m").alias("v"))).distinct())
    rooted = edges.union(edges.select("v", "v")).union(loops).groupBy("u").agg(F.min("v").alias("v"))
    return rooted.select(F.col("u").alias("node"), F.col("v").alias("component"))


def paired_blocks(df: DataFrame, key: str, row: str, most: int) -> DataFrame:
    """Deal the rows of each group so that any two of them meet, with at most about ``2 * most`` rows together.

    Adds ``block_a``, ``block_b`` and ``block``. Groups of up to ``most`` rows stay whole. Larger
    ones are cut into blocks by a hash of ``row``, and every two blocks form a group of their own:
    compare all rows where ``block_a = block_b``, and rows of different blocks elsewhere.
    """
    sizes = kept(df.groupBy(key).agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias("block_n")))
    return deal_blocks(df.join(sizes, key), row)


def deal_blocks(df: DataFrame, row: str) -> DataFrame:
    """As :func:`paired_blocks`, for rows that already carry their group's number of blocks as ``block_n``."""
    dealt = df.withColumn("block", F.pmod(F.xxhash64(F.lit(7), row), "block_n").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("block_n") - 1)))
    return dealt.withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")}).drop("other", "block_n")


def spanning_links(close, n: int) -> np.ndarray:
    """Links (a, b) that connect the same rows as all close pairs do, at most ``n - 1`` of them.

    ``close(i, rest)`` tells which of the row numbers ``rest`` are close to row ``i``.
    """
    rest, found = np.arange(n), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            i = queue.pop()
            near = close(i, rest)
            reached, rest = rest[near], rest[~near]
            queue += reached.tolist()
            found += [(i, j) for j in reached.tolist()]
    return np.array(found, dtype=np.int64).reshape(-1, 2)
