"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.session import shared_dir


def _size(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.col("v").cast("decimal(38,0)")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds two long columns ``u`` and ``v``; direction, repeats and self-loops do not matter.
    Each node first hangs its larger neighbours on its smallest one, then its smaller ones, until only stars
    are left, which takes a number of rounds in the order of the logarithm of the longest chain. Every round
    is written to the checkpoint folder, which bounds the plan and what a lost executor costs. Minimums
    are written before the join that uses them, so that adaptive execution can split a node with very many
    neighbours. Returns ``node`` and ``component``.
    """
    shared_dir(edges.sparkSession)
    known = edges.where("u IS NOT NULL AND v IS NOT NULL")
    nodes = known.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    loops, edges = nodes.where("u = v"), nodes.where("u <> v")
    before = None
    while (now := _size(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")).checkpoint()
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint()
        low = edges.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        hung = edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = hung.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    rooted = edges.union(edges.select("v", "v")).union(loops).groupBy("u").agg(F.min("v").alias("v"))
    return rooted.select(F.col("u").alias("node"), F.col("v").alias("component"))
