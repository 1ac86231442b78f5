"""Approximate nearest neighbours by largest inner product, from random projections indexed by a kd-tree.

An extra coordinate gives all candidates the same length, so the largest inner product is the smallest
distance. Projections onto a few Gaussian directions keep distances in the mean: the squared projected
distance over the squared distance follows a chi-square distribution. So candidates are verified in the
order of projected distance until the next one is so far that a closer vector than the k-th best found
would have turned up before with probability ``sure``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.components import kept
from cohortscope.llm.vectors import matrix, usable_vectors

NEIGHBOURS = 20
DIRECTIONS = 32
SURE = 0.9
#: Candidates of a block that a query verifies before the first stopping test.
FIRST_VERIFIED = 128
BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Vectors read to place the kd-tree's cuts; they decide balance, not results.
CUT_SAMPLE = 20_000
BLOCK = "ids binary, vectors binary"


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        below = 1 - math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = ((low + high) / 2, high) if below < p else (low, (low + high) / 2)
    return high


class KdTree:
    """Cuts space at medians of a sample and knows how near each leaf's box is to a point."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.cuts: list[tuple[int, float] | None] = []
        boxes = [(sample, np.full((2, sample.shape[1]), [[-np.inf], [np.inf]]))]
        self.depth = max(0, math.ceil(math.log2(max(leaves, 1))))
        for _ in range(self.depth):
            halves = []
            for points, box in boxes:
                axis = int(np.argmax(points.std(axis=0))) if len(points) else 0
                cut = float(np.median(points[:, axis])) if len(points) else 0.0
                self.cuts.append((axis, cut))
                for side, keep in ((1, points[:, axis] <= cut), (0, points[:, axis] > cut)):
                    half = box.copy()
                    half[side, axis] = min(half[1, axis], cut) if side else max(half[0, axis], cut)
                    halves.append((points[keep], half))
            boxes = halves
        self.low, self.high = np.stack([b[0] for _, b in boxes]), np.stack([b[1] for _, b in boxes])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for level in range(self.depth):
            axis, cut = (np.array(x) for x in zip(*self.cuts[2**level - 1 : 2 ** (level + 1) - 1], strict=True))
            node = 2 * node + (points[np.arange(len(points)), axis[node]] > cut[node])
        return node

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf's box."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            x = points[:, axis, None]
            out += np.maximum(0, np.maximum(self.low[:, axis] - x, x - self.high[:, axis])) ** 2
        return out


class Projection:
    """The Gaussian directions, and the coordinate that evens out the candidates' lengths."""

    def __init__(self, size: int, longest: float, directions: int = DIRECTIONS, seed: int = 3):
        self.axes = np.random.default_rng(seed).standard_normal((size + 1, directions))
        self.square = longest**2

    def candidates(self, x: np.ndarray) -> np.ndarray:
        extra = np.sqrt(np.maximum(0, self.square - (x * x).sum(axis=1)))
        return x @ self.axes[:-1] + extra[:, None] * self.axes[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return q @ self.axes[:-1]


def _search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, bounds: np.ndarray, proj: Projection, k: int, limit: float) -> pd.DataFrame:
    """The best candidates of one block for each query, none worse than the query's bound.

    The candidates that are nearest in the projection are verified first. The k-th best of them tells how
    far the stopping test lets each query go on; candidates within that reach are verified together.
    """
    places, targets = proj.queries(q), proj.candidates(x)
    far = (places**2).sum(axis=1)[:, None] + (targets**2).sum(axis=1) - 2 * places @ targets.T
    far[query_ids[:, None] == ids] = np.inf
    length = proj.square + (q * q).sum(axis=1)
    first = min(len(ids), FIRST_VERIFIED)
    near = np.argpartition(far, first - 1, axis=1)[:, :first]
    early = np.einsum("qd,qnd->qn", q, x[near])
    early[np.isinf(np.take_along_axis(far, near, axis=1))] = -np.inf
    bound = np.maximum(bounds, np.partition(early, first - k, axis=1)[:, first - k]) if first >= k else bounds
    scores = np.where(far <= (limit * (length - 2 * bound))[:, None], q @ x.T, -np.inf)
    np.put_along_axis(scores, near, early, axis=1)
    least = np.maximum(bounds, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]) if len(ids) >= k else bounds
    found = []
    for at in range(0, len(q), 32):  # few at a time, as very many candidates can tie
        part = scores[at : at + 32]
        # matrix products round differently, so scores at the border are settled by exact sums
        own, c = np.nonzero((part >= (least - 1e-12 * length)[at : at + 32, None]) & (part > -np.inf))
        exact = (x[c] * q[at + own]).sum(axis=1)
        order = np.lexsort((ids[c], -exact, own))
        own, c, exact = own[order], c[order], exact[order]
        good = (np.arange(len(own)) - np.searchsorted(own, own) < k) & (exact >= bounds[at + own])
        found.append(pd.DataFrame({"query_id": query_ids[at + own[good]], "vec_id": ids[c[good]], "score": exact[good]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows with ``leaf``, ``vec_id`` and ``v`` as packed blocks of about ``size`` rows of one leaf."""
    parts = kept(rows.groupBy("leaf").agg(F.ceil(F.count("*") / F.lit(size)).alias("parts")))
    dealt = rows.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).select("leaf", "part", "vec_id", "v")

    def pack(g: pd.DataFrame) -> pd.DataFrame:
        g = g.sort_values("vec_id")
        ids, x = g["vec_id"].to_numpy(dtype=np.int64), matrix(g["v"])
        return pd.DataFrame({"leaf": g["leaf"].iloc[:1].to_numpy(), "ids": [ids.tobytes()], "vectors": [x.tobytes()]})

    return dealt.groupBy("leaf", "part").applyInPandas(pack, f"leaf long, {BLOCK}")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(rows: DataFrame, is_query: Column, k: int = NEIGHBOURS, sure: float = SURE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first, ties to the smaller id.

    ``rows`` holds ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them, and every
    other row is a candidate. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision. Queries with fewer candidates get them all. Vectors that cannot be
    compared (see :func:`usable_vectors`) take no part, and the others meet those of their own length;
    rows without an id take no part, other columns are ignored, and an empty table gives an empty result.
    """
    vectors = kept(usable_vectors(rows).where("vec_id IS NOT NULL"))
    asked = rows.where(is_query).select(F.col("vec_id").cast("long").alias("vec_id")).distinct().withColumn("ask", F.lit(True))
    lengths = [r["n"] for r in vectors.select(F.size("v").alias("n")).distinct().orderBy("n").collect()]
    parts = [_nearest_of_length(vectors.where(F.size("v") == n), asked, k, sure) for n in lengths or [0]]
    return reduce(DataFrame.unionByName, parts)


def _nearest_of_length(vectors: DataFrame, asked: DataFrame, k: int, sure: float) -> DataFrame:
    """The result of :func:`nearest` for vectors that all have the same length.

    Each query first searches the leaf it falls into. Its k-th best there tells which other leaves the
    stopping test lets it skip. Candidates and queries travel in packed blocks of bounded size.
    """
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, longest, size = vectors.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("v"))).first()
    proj = Projection(size or 1, longest or 0.0)
    sample = matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(CUT_SAMPLE).toPandas()["v"])
    tree = KdTree(proj.candidates(sample.reshape(-1, size or 1)), math.ceil(n / BLOCK_ROWS))
    limit = chi_square_quantile(sure, DIRECTIONS)
    width = size or 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = matrix(b["v"]).reshape(-1, width)
            home = tree.leaf(np.where(b["ask"].to_numpy()[:, None], proj.queries(x), proj.candidates(x)))
            yield pd.DataFrame({"leaf": tree.leaf(proj.candidates(x)), "home": home, "vec_id": b["vec_id"], "ask": b["ask"], "v": b["v"]})

    marked = vectors.join(asked, "vec_id", "left").withColumn("ask", F.coalesce("ask", F.lit(False)))
    placed = kept(marked.mapInPandas(place, "leaf long, home long, vec_id long, ask boolean, v array<double>"))
    candidates = kept(_blocks(placed.select("leaf", "vec_id", "v"), BLOCK_ROWS))
    queries = placed.where("ask").select(F.col("home").alias("leaf"), "vec_id", "v").distinct()
    asking = _blocks(queries, QUERY_ROWS).select("leaf", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    asking = kept(asking.withColumn("bounds", F.lit(None).cast("binary")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for b in batches for r in b.itertuples()):
            query_ids = np.frombuffer(row.query_ids, dtype=np.int64)
            bounds = np.full(len(query_ids), -np.inf) if row.bounds is None else np.frombuffer(row.bounds, dtype=np.float64)
            x, q = (np.frombuffer(v, dtype=np.float64).reshape(-1, width) for v in (row.vectors, row.query_vectors))
            yield _search(np.frombuffer(row.ids, dtype=np.int64), x, query_ids, q, bounds, proj, k, limit)

    found = "query_id long, vec_id long, score double"
    at_home = kept(_best(asking.join(candidates, "leaf").mapInPandas(search, found), k))
    bound = at_home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = queries.join(bound, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), QUERY_ROWS):
                part = b.iloc[at : at + QUERY_ROWS]
                ids, q, least = part["vec_id"].to_numpy(), matrix(part["v"]), part["bound"].to_numpy()
                near = tree.distances(proj.queries(q)) <= (limit * (proj.square + (q * q).sum(axis=1) - 2 * least))[:, None]
                near[np.arange(len(part)), part["leaf"]] = False
                for leaf in np.flatnonzero(near.any(axis=0)):
                    own = near[:, leaf]
                    yield pd.DataFrame({"leaf": [leaf], "query_ids": [ids[own].tobytes()], "query_vectors": [q[own].tobytes()], "bounds": [least[own].tobytes()]})

    visits = bounded.mapInPandas(visit, "leaf long, query_ids binary, query_vectors binary, bounds binary")
    elsewhere = visits.join(candidates, "leaf").mapInPandas(search, found)
    return _best(at_home.drop("rank").unionByName(elsewhere).distinct(), k).select("query_id", "rank", "vec_id", "score")
