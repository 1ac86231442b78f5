"""Near-duplicate embeddings by passes of random hash buckets.

Each pass puts every vector into a bucket by a few random hash bits (on which side of random planes it
lies) and compares all vectors of a bucket. Close vectors agree in most bits, so they share a bucket
unless a plane separates them; other passes have other planes. That chance depends on nothing but the
angle between the two, so pairs in crowded places are found as surely as others: their buckets are
larger, and are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components, deal_blocks, kept, paired_blocks, spanning_links
from cohortscope.llm.vectors import matrix, unit_rows, usable_vectors

MIN_COSINE = 0.95
#: Vectors in a bucket, were all buckets alike.
BUCKET_ROWS = 1024
#: Share of links at exactly the smallest cosine that all passes together may miss.
MISSED = 1e-4
BLOCK_ROWS = 4096


def bits_needed(rows: int) -> int:
    """Hash bits that cut ``rows`` vectors into buckets of about ``BUCKET_ROWS``."""
    return max(0, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))


def passes_needed(bits: int, cosine: float = MIN_COSINE, missed: float = MISSED) -> int:
    """Passes after which a pair at the smallest cosine has met but for a share of ``missed``.

    A plane separates the pair with probability angle / pi, and it meets if none of ``bits`` planes does.
    """
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(max(missed, 1 - meet)))


def _links(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links that connect the same vectors of a group as all its close pairs do."""
    x, rows = unit_rows(matrix(group["v"])), group["rep"].to_numpy()
    near = np.vstack([x[at : at + 1024] @ x.T >= cosine for at in range(0, len(x), 1024)])
    busy = np.flatnonzero(near.sum(axis=1) > 1)
    near = near[np.ix_(busy, busy)]
    pairs = busy[spanning_links(lambda i, rest: near[i, rest], len(busy))]
    return pd.DataFrame({"u": rows[pairs[:, 0]], "v": rows[pairs[:, 1]]})


def _partners(group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Per vector, how many vectors of the other block (or its own) it links with, copies included."""
    x, copies, block = unit_rows(matrix(group["v"])), group["copies"].to_numpy(), group["block"].to_numpy()
    across = group["block_a"].iloc[0] != group["block_b"].iloc[0]
    n = np.zeros(len(x), dtype=np.int64)
    for at in range(0, len(x), 1024):
        near = x[at : at + 1024] @ x.T >= cosine
        if across:
            near &= block[at : at + 1024, None] != block[None, :]
        else:
            near[np.arange(len(near)), at + np.arange(len(near))] = False
        n[at : at + 1024] = near @ copies
    return pd.DataFrame({"rep": group["rep"], "n": n})


def vector_groups(rows: DataFrame, cosine: float = MIN_COSINE, seed: int = 5) -> DataFrame:
    """Links of at least ``cosine`` among all vectors of ``vec_id``, ``embedding``, and their components.

    Returns a row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and ``kept`` (whether it is that
    one). Exact copies are compared once. Passes find the components; links are then counted over all
    pairs within each component, in blocks, so dense groups lose none. Vectors that cannot be compared
    (see :func:`usable_vectors`) link with nothing, and others only with vectors of their own length. An empty table gives an empty result.
    """
    vectors = kept(usable_vectors(rows))
    classes = kept(vectors.groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    n, longest = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    rng = np.random.default_rng(seed)
    bits = bits_needed(n)
    passes = passes_needed(bits, cosine)
    planes = rng.standard_normal((passes * bits, longest or 1))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for length, part in b.groupby(b["v"].map(len)):
                sides = (matrix(part["v"]) @ planes[:, :length].T > 0).reshape(len(part), passes, bits)
                words = sides @ (1 << np.arange(bits, dtype=np.int64))
                yield pd.DataFrame({"buckets": list(words * passes + np.arange(passes)), "rep": part["rep"].to_numpy(), "v": part["v"].to_numpy()})

    words = classes.select("rep", "v").mapInPandas(hashed, "buckets array<long>, rep long, v array<double>")
    placed = words.select(F.size("v").alias("length"), F.explode("buckets").alias("bucket"), "rep", "v")
    blocks = placed.groupBy("length", "bucket").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("block_n"))
    # only crowded buckets are cut, so there is at most one of them for every BLOCK_ROWS rows
    crowded = F.broadcast(kept(blocks.where("block_n > 1")))
    cut = placed.join(crowded, ["length", "bucket"], "left").withColumn("block_n", F.coalesce("block_n", F.lit(1)))
    together = deal_blocks(cut, "rep").select("length", "bucket", "block_a", "block_b", "rep", "v").groupBy("length", "bucket", "block_a", "block_b")
    links = together.applyInPandas(lambda g: _links(g, cosine), "u long, v long")
    groups = kept(connected_components(links))

    members = classes.join(groups.withColumnRenamed("node", "rep"), "rep")
    dealt = paired_blocks(members, "component", "rep", BLOCK_ROWS).select("component", "block_a", "block_b", "block", "rep", "copies", "v")
    partners = dealt.groupBy("component", "block_a", "block_b").applyInPandas(lambda g: _partners(g, cosine), "rep long, n long")
    linked = partners.groupBy("rep").agg(F.sum("n").alias("n"))
    known = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left").join(linked, "rep", "left")
    known = kept(known.select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    found = vectors.join(known, "v").select("vec_id", "n_links", "component_id").distinct()
    every = rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(found, "vec_id", "left")
    every = every.withColumns({"n_links": F.coalesce("n_links", F.lit(0).cast("long")), "component_id": F.coalesce("component_id", "vec_id")})
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))
