"""Hard negatives for training an embedding model: other-label rows that score close below a true match.

Scores are exact integer inner products, computed for several candidates at once. Made non-negative and
shifted into separate fields, the components of neighbouring candidates form one wide integer. Multiplied
by an anchor component and summed, each field holds its candidate's own sum, which is then read out. A
double holds 53 bits exactly, so the products run as ordinary matrix products over doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.llm.components import kept, renewed

POSITIVES, NEGATIVES = 5, 10
#: A negative scores between these percentages of the positive's score.
LOW, HIGH = 30, 90
SCALE = 256
#: At most about as many candidates meet as many anchors in one task.
BLOCK_ROWS = 16_384
#: Anchors scored at once, which bounds the matrix of scores.
STEP = 128
EXACT_BITS = 53
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors (rows of doubles) as 64-bit integers, anchors by candidates.

    The more bits the largest possible score needs, the fewer candidates share a double. Where not even
    one fits, Python's integers are multiplied; scores beyond 64 bits become the nearest that fits.
    """
    a, b = (float(np.abs(x).max(initial=0)) for x in (anchors, candidates))
    width = int(2 * a * b * anchors.shape[1]).bit_length() + 1 if np.isfinite(a * b) else EXACT_BITS + 1
    if width > EXACT_BITS:
        whole = [np.vectorize(int, otypes=[object])(x) for x in (anchors, candidates)]
        return np.clip(whole[0] @ whole[1].T, LEAST, MOST).astype(np.int64)
    fields = EXACT_BITS // width
    wide = np.zeros((-(-len(candidates) // fields), candidates.shape[1]))
    for k in range(fields):
        own = candidates[k::fields]
        wide[: len(own)] += (own + b) * 2.0 ** (k * width)
    sums = (anchors @ wide.T).astype(np.int64)
    out = np.empty((len(anchors), len(candidates)), dtype=np.int64)
    for k in range(fields):  # the field as a signed number, which then leaves the sum
        field = ((sums + (1 << width - 1)) & ((1 << width) - 1)) - (1 << width - 1)
        own = out[:, k::fields]
        own[:] = field[:, : own.shape[1]]
        sums = (sums - field) >> width
    return out - (anchors.sum(axis=1) * b).astype(np.int64)[:, None]


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """Components times ``SCALE``, rounded down; beyond the range of doubles, the largest double."""
    top = np.finfo(np.float64).max
    with np.errstate(over="ignore"):
        return np.clip(np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE), -top, top)


def first_of(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, ties by the smaller id."""
    if len(scores) > 4 * n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return near[np.lexsort((ids[near], -scores[near]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def within(positive: int) -> tuple[int, int]:
    """The lowest and highest score of a negative for a positive's score."""
    return -(-LOW * int(positive) // 100), HIGH * int(positive) // 100


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Bring every block of anchors together with every block of candidates, and collect what ``search`` finds.

    ``search`` gets some anchors, the candidates of their vectors' length, and the scores between them.
    """
    parts, sides = (-(-df.count() // BLOCK_ROWS) or 1 for df in (rows, anchors))
    every = {n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, sides)}
    left = rows.withColumns({"part": (F.col("row") % parts).cast("int"), "side": every[sides]})
    right = renewed(anchors).withColumns({"part": every[parts], "side": F.pmod(F.xxhash64("row"), F.lit(sides)).cast("int")})

    def compare(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        lengths = [df["v"].map(len).to_numpy(dtype=np.int64) for df in (candidates, asking)]
        for n in np.intersect1d(*lengths):
            own, asked = candidates[lengths[0] == n], asking[lengths[1] == n]
            vectors, targets = whole_numbers(own["v"]), whole_numbers(asked["v"])
            for at in range(0, len(asked), STEP):
                found += search(asked.iloc[at : at + STEP], own, packed_products(targets[at : at + STEP], vectors))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return left.groupBy("part", "side").cogroup(right.groupBy("part", "side")).applyInPandas(compare, schema)


def _positives(asked: pd.DataFrame, own: pd.DataFrame, scores: np.ndarray) -> Iterator[tuple]:
    rows, ids, labels = (own[c].to_numpy() for c in ("row", "id", "label"))
    for i, a in enumerate(asked.itertuples()):
        same = np.flatnonzero((labels == a.label) & (rows != a.row))
        for j in same[first_of(scores[i, same], ids[same], POSITIVES)]:
            yield a.row, ids[j], rows[j], scores[i, j]


def _negatives(asked: pd.DataFrame, own: pd.DataFrame, scores: np.ndarray) -> Iterator[tuple]:
    ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
    for i, a in enumerate(asked.itertuples()):
        others = np.flatnonzero(labels != a.label)
        reached = scores[i, others]
        for positive in a.positives:
            low, high = within(positive["score"])
            near = others[(reached >= low) & (reached <= high)]
            for j in near[first_of(scores[i, near], ids[near], NEGATIVES)]:
                yield a.row, positive["place"], ids[j], scores[i, j]


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its best true matches, the best rows of other labels that score clearly lower.

    ``rows`` holds ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the anchors among them, and
    every row is a candidate. A score is the inner product of the components times 256, rounded down. An
    anchor's positives are its 5 highest-scoring other rows of the same label. A positive's negatives are
    the 10 highest-scoring rows of other labels at 30 to 90 percent of its score; a negative score has none.
    Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null label, a null vector, or a null or non-finite component take no part; vectors meet
    those of their own length. A repeated row is a row of its own: it can be its copy's positive, and a
    repeated anchor has its results again. A row without an id can't be an anchor, and counts as the smallest
    id. Other columns are ignored. An empty table gives an empty result.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & (F.size(v) > 0))
    known = F.coalesce(F.col("vec_id").cast("long"), F.lit(LEAST))
    chosen = usable.select(known.alias("id"), v.alias("v"), F.col("label").cast("long").alias("label"), is_anchor.alias("asks"))
    # written once, as row numbers must be the same each time the rows are read
    numbered = kept(chosen.withColumn("row", F.monotonically_increasing_id()))
    candidates, anchors = numbered.drop("asks"), numbered.where("asks").drop("asks")

    matched = _meet(candidates, anchors, _positives, "anchor long, id long, row long, score long")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    positives = matched.withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES)
    positives = kept(positives.select("anchor", "place", "id", "score"))

    listed = positives.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    found = _meet(candidates, anchors.join(listed, "row"), _negatives, "anchor long, place int, negative long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "negative")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEGATIVES)
    named = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    true_matches = positives.select("anchor", "place", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    return ranked.join(true_matches, ["anchor", "place"]).join(named, "anchor").select(
        "anchor_id", F.nullif("positive", F.lit(LEAST)).alias("positive_id"), "rank",
        F.nullif("negative", F.lit(LEAST)).alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
