"""Mix sources to target weights: a token budget flows down a tree of domains, languages and sources.

Each node divides its budget among its children by weight. A child cannot take more than its documents
hold in ``max_epochs`` passes; what it leaves goes to its siblings, and only what all siblings leave
goes to the next level up, because a node's own limit is the sum of its children's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.components import kept

MAX_EPOCHS = 4
SEED = 17
#: Documents in one slice of a leaf's shuffled order; only the slice where the budget ends is sorted.
SLICE_DOCS = 4096
#: Ways to deal the documents of one leaf when they meet the leaf's budget, as one leaf can hold a third of them.
LANES = 64


def _weight(column: str, weights: dict[str, float]) -> Column:
    """The weight of a node's value; those not named weigh 1."""
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(column) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def divide_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Replace ``budget`` (the parent's) by each child's part, given ``weight`` above 0 and ``capacity``.

    Children fill up in the order of capacity over weight. Those that the fair level would overfill
    get their capacity, and the rest share what remains by weight.
    """
    siblings = Window.partitionBy(*parent)
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    full = children.withColumn("full", before + F.col("capacity") / F.col("weight") * rest <= F.col("budget"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    share = F.when(F.col("full"), F.col("capacity")).otherwise(left * F.col("weight") / F.nullif(open_weight, F.lit(0.0)))
    return full.withColumn("part", share).drop("budget", "full").withColumnRenamed("part", "budget")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], size: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns, ``supply`` in tokens) with ``budget``, the tokens to take from each.

    The mix has ``size`` times the tokens of the supply. Nodes of weight 0 or less get nothing.
    """
    allowed = leaves.withColumn("capacity", F.col("supply") * F.lit(float(max_epochs)))
    for level in levels:
        allowed = allowed.where(_weight(level, weights.get(level, {})) > 0)
    top = leaves.groupBy(F.lit(1).alias("root")).agg((F.sum("supply") * size).alias("budget"))
    given, parent = top, ["root"]
    for level in levels:
        path = [*parent, level]
        nodes = allowed.withColumn("root", F.lit(1)).groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns({"weight": _weight(level, weights.get(level, {})), "node": F.col(level)})
        given = divide_budget(nodes.join(given, parent), parent).select(*path, "budget")
        parent = path
    return leaves.join(given.drop("root"), levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    size: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How often each document enters a mix with the target ``weights``.

    The mix has ``size`` times the tokens of ``docs``. ``levels`` names the tree's levels from the top and gives each one's value as an expression over
    ``docs``. A leaf whose budget exceeds its supply repeats whole epochs; the last one is the
    start of its documents in a seeded random order, as many as fit into the remaining tokens.
    Returns the level columns, ``doc_id``, ``n_tokens`` (words and one end token) and ``epochs``.

    Null levels form a node of their own, "(none)". Null and empty texts weigh one token. A repeated
    row is a document of its own. An empty table gives an empty result.
    """
    names = list(levels)
    tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")) + 1
    columns = [F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in levels.items()]
    rows = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *columns, tokens.cast("long").alias("n_tokens")))
    leaves = kept(rows.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("supply"), F.count("*").alias("n_docs")))
    plan = leaf_budgets(leaves, names, weights, size, max_epochs)
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    plan = kept(plan.select(*names, "n_docs", whole.alias("whole"), (F.col("budget") - whole * F.col("supply")).alias("rest")))

    # place in the seeded order, from 0 to 1, and the slice of the leaf that it falls into
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "doc_id"), 11) / F.lit(float(2**53))
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    dealt = rows.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int"))
    placed = dealt.join(plan.withColumn("lane", lanes), [*names, "lane"]).withColumn("place", place)
    placed = placed.withColumn("slice", F.floor(F.col("place") * F.ceil(F.col("n_docs") / SLICE_DOCS)))
    order = Window.partitionBy(*names).orderBy("slice")
    slices = placed.groupBy(*names, "slice", "rest").agg(F.sum("n_tokens").alias("n"))
    slices = slices.withColumn("before", F.sum("n").over(order) - F.col("n"))
    edge = kept(slices.where("before <= rest AND before + n > rest").select(*names, F.col("slice").alias("edge"), "before"))

    cut = placed.join(edge.withColumn("lane", lanes), [*names, "lane"], "left")
    outside = cut.where("edge IS NULL OR slice <> edge").withColumn("last", F.expr("edge IS NULL AND rest > 0 OR slice < edge"))
    within = Window.partitionBy(*names).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    inside = cut.where("slice = edge").withColumn("last", F.col("before") + F.sum("n_tokens").over(within) <= F.col("rest"))
    epochs = (F.col("whole") + F.coalesce("last", F.lit(False)).cast("int")).cast("int").alias("epochs")
    return outside.unionByName(inside).select("doc_id", *names, "n_tokens", epochs)
