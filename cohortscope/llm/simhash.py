"""SimHash near-duplicates: fingerprints within a few bits, found exactly with vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import connected_components, kept, paired_blocks, spanning_links

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Rows compared with each other at once, and rows a tree's leaf should hold.
BLOCK_ROWS = 8192
LEAF_ROWS = 256
#: Fingerprints read to place the balls' radii at the median; they decide balance, not results.
RADIUS_SAMPLE = 4096


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer; 0 without words."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    last = ends[words - 1 :] - 1 if len(parts) > words else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    ones, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), 65536):
        spans = zip(first[at : at + 65536].tolist(), last[at : at + 65536].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit) of every whole text; null and blank texts get 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": np.array([fingerprint(t, words) for t in b["text"]], dtype=np.int64)})

    # ids travel as text, as pandas would round large ones next to a null
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(run, "doc_id string, fp long").withColumn("doc_id", F.col("doc_id").cast("long"))


class VantageForest:
    """Trees that send fingerprints to leaves where every two within ``bits`` bits meet at least once.

    The 64 bits are dealt to ``trees`` masks. Two fingerprints that differ in at most ``bits`` bits
    differ in at most ``bits // trees`` of one mask's bits, so that tree finds them by Hamming
    distance under its mask. A node splits by distance to a vantage point: inside or outside a ball.
    By the triangle inequality the distances of a pair differ by no more than the pair's own, so
    only those inside and that near to the ball's edge also visit the outer branch.
    """

    def __init__(self, sample: np.ndarray, rows: int, bits: int, trees: int = 3, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.reach = bits // trees
        self.levels = max(0, math.ceil(math.log2(max(rows, 1) / LEAF_ROWS)))
        masks = [sum(1 << int(b) for b in part) for part in np.array_split(rng.permutation(64), trees)]
        self.masks = np.array(masks, dtype=np.uint64)
        self.points = rng.integers(0, 2**64, (trees, self.levels), dtype=np.uint64)
        self.radii = np.zeros((trees, self.levels), dtype=np.int64)
        for t, level in np.ndindex(self.radii.shape):
            self.radii[t, level] = np.median(self._distance(sample, t, level)) if len(sample) else 0

    def _distance(self, fp: np.ndarray, tree: int, level: int) -> np.ndarray:
        return np.bitwise_count((fp ^ self.points[tree, level]) & self.masks[tree]).astype(np.int64)

    def leaves(self, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the leaves they visit."""
        rows, codes = [], []
        for tree in range(len(self.masks)):
            at, code = np.arange(len(fp)), np.full(len(fp), tree, dtype=np.int64)
            for level in range(self.levels):
                d, radius = self._distance(fp[at], tree, level), self.radii[tree, level]
                edge = (d <= radius) & (d > radius - self.reach)
                at, code = np.concatenate([at, at[edge]]), np.concatenate([2 * code + (d > radius), 2 * code[edge] + 1])
            rows.append(at)
            codes.append(code * len(self.masks) + tree)
        return np.concatenate(rows), np.concatenate(codes)


def _links(group: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Links that connect what lies within ``bits`` bits in one leaf or pair of blocks."""
    fp = group["fp"].to_numpy().view(np.uint64)
    linked = np.zeros(len(fp), dtype=bool)
    for at in range(0, len(fp), 512):  # most fingerprints have no partner: find those that do first
        linked[at : at + 512] = (np.bitwise_count(fp[at : at + 512, None] ^ fp[None, :]) <= bits).sum(axis=1) > 1
    fp = fp[linked]
    pairs = spanning_links(lambda i, rest: np.bitwise_count(fp[rest] ^ fp[i]) <= bits, len(fp))
    return pd.DataFrame({"u": fp[pairs[:, 0]].view(np.int64), "v": fp[pairs[:, 1]].view(np.int64)})


def fingerprint_links(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``, ``v`` between distinct fingerprints ``fp`` that connect all pairs within ``bits`` bits."""
    sample = distinct.orderBy(F.xxhash64("fp")).limit(RADIUS_SAMPLE).toPandas()["fp"].to_numpy(dtype=np.int64)
    forest = VantageForest(sample.view(np.uint64), distinct.count(), bits)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = b["fp"].to_numpy(dtype=np.int64)
            rows, leaf = forest.leaves(fp.view(np.uint64))
            yield pd.DataFrame({"leaf": leaf, "fp": fp[rows]})

    spread = kept(distinct.select("fp").mapInPandas(visits, "leaf long, fp long"))
    dealt = paired_blocks(spread, "leaf", "fp", BLOCK_ROWS).select("leaf", "block_a", "block_b", "fp")
    return dealt.groupBy("leaf", "block_a", "block_b").applyInPandas(lambda g: _links(g, bits), "u long, v long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked through steps of at most ``bits`` bits.

    Returns ``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` reachable. Documents
    with equal fingerprints are one node, so copies cost nothing beyond the first. Null, empty and
    blank texts have fingerprint 0 and link like any other; rows that repeat stay repeated; an empty
    table gives an empty result. Only ``doc_id`` and ``text`` are read, whatever else there is.
    """
    prints = kept(fingerprints(docs, words))
    distinct = kept(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, bits)).withColumnRenamed("node", "fp")
    named = distinct.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = kept(kept(named.select("fp", "component")).join(kept(smallest), "component").select("fp", "component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
