"""Toxicity from document labels alone: sentence scores joined by noisy-or, trained as multiple-instance learning.

A document is toxic if at least one of its sentences is. Only documents carry labels, so each sentence
gets a probability from its words and a document the probability that not all its sentences are clean:
1 - prod(1 - p). The gradient of the document's loss reaches mostly the sentences that explain it, which
is how the model learns to point at the offending ones. Toxic documents without a telling word are
explained by one background probability for each document, so length alone makes no text toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")
#: At most this many labelled documents are used to fit the model, picked by a hash of their id.
LABELLED_ROWS = 20_000
REJECT_FROM = 0.7
#: A word is a feature if it occurs in this many labelled documents and its share of toxic ones is this many standard errors off.
MIN_DOCS, MIN_ERRORS, MAX_WORDS = 5, 5.0, 4096
#: Log-odds of a sentence whose words tell nothing, and of a document's background before anything is learned.
START_BIAS = -6.0


def _doubt(odds: np.ndarray | float) -> np.ndarray | float:
    """What a sentence takes off the log-probability that its document is clean, beyond one whose words tell nothing."""
    return np.maximum(0.0, np.logaddexp(0.0, odds) - np.logaddexp(0.0, START_BIAS))


@dataclass(frozen=True)
class SentenceModel:
    """Word weights in a sentence's log-odds, and the log-odds that a document is toxic without a telling word."""

    weights: dict[str, float]
    background: float

    def _clean(self, text: str) -> tuple[float, list[tuple[float, int, int]]]:
        """Log-probability that all sentences are clean, and (probability, start, end) of those with a known word."""
        low = text.lower()
        total, found = -np.logaddexp(0.0, self.background), []
        if self.weights.keys().isdisjoint(WORD.findall(low)):
            return total, found
        for m in SENTENCE.finditer(low):
            known = self.weights.keys() & set(WORD.findall(m[0]))
            if known:
                odds = START_BIAS + sum(self.weights[w] for w in known)
                total -= _doubt(odds)
                found.append((float(1 / (1 + np.exp(-odds))), m.start(), m.end()))
        return total, found

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic; an empty one has only the background."""
        return float(-np.expm1(self._clean(text or "")[0]))

    def offending(self, text: str | None, least: float = 0.5) -> list[tuple[float, int, int]]:
        """Sentences that are themselves likely toxic, as (probability, start, end) in the lower-cased text."""
        return [s for s in self._clean(text or "")[1] if s[0] >= least]


def _fit(texts: list[str], toxic: np.ndarray, steps: int = 300, rate: float = 0.1, prior: float = 0.03) -> SentenceModel:
    """Fit by full-batch Adam on the noisy-or likelihood.

    ``prior`` pulls the weights towards zero, as strongly for many documents as for few. So a word that only
    a small part of them has still gets its full weight once enough documents show it.
    """
    seen, bad = Counter(), Counter()
    for text, y in zip(texts, toxic, strict=True):
        words = set(WORD.findall(text.lower()))
        seen.update(words)
        if y:
            bad.update(words)
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    errors = {w: (bad[w] - n * share) / np.sqrt(n * share * (1 - share)) for w, n in seen.items() if n >= MIN_DOCS}
    words = sorted((w for w, z in errors.items() if abs(z) >= MIN_ERRORS), key=lambda w: (-abs(errors[w]), w))[:MAX_WORDS]
    index = {w: i for i, w in enumerate(words)}
    rows, cols, owner = [], [], []
    for d, text in enumerate(texts):
        for s in SENTENCE.findall(text.lower()):
            known = [index[w] for w in set(WORD.findall(s)) if w in index]
            if known:
                cols += known
                rows += [len(owner)] * len(known)
                owner.append(d)
    rows, cols, owner = (np.array(x, dtype=np.int64) for x in (rows, cols, owner))
    theta = np.append(np.zeros(len(words)), START_BIAS)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = START_BIAS + np.bincount(rows, theta[cols], len(owner))
        clean = -np.bincount(owner, _doubt(odds), len(texts)) - np.logaddexp(0, theta[-1])
        clean = np.minimum(clean, -1e-9)
        # d loss / d odds of a sentence: its probability times (1 if the document is clean, else -P(clean) / P(toxic))
        pull = np.where(toxic == 1, -1 / np.expm1(-clean), 1.0)
        slope = np.where(odds >= START_BIAS, pull[owner] / (1 + np.exp(-odds)), 0.0)
        gradient = np.append(np.bincount(cols, slope[rows], len(words)), pull.sum() / (1 + np.exp(-theta[-1])))
        gradient = (gradient + prior * np.append(theta[:-1], 0)) / max(len(texts), 1)
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(dict(zip(words, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> SentenceModel:
    """Fit on at most ``most`` labelled documents, in one task; the model, a few thousand words, comes back.

    Rows without a text or label are left out. Without any labels every document scores near zero.
    """
    marked = labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    some = marked.orderBy(F.xxhash64("id"), "id").limit(most)
    chosen = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("id"), "text").join(some, "id").select("id", "text", "toxic")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "text": [], "toxic": []}), *batches]).sort_values("id")
        model = _fit(rows["text"].tolist(), rows["toxic"].to_numpy(dtype=np.int64))
        yield pd.DataFrame({"word": [*model.weights, None], "weight": [*model.weights.values(), model.background]})

    fitted = chosen.repartition(1).mapInPandas(run, "word string, weight double").toPandas()
    weights = {w: x for w, x in zip(fitted["word"], fitted["weight"], strict=True) if w is not None}
    return SentenceModel(weights, float(fitted.loc[fitted["word"].isna(), "weight"].sum()) if len(fitted) else START_BIAS)


def toxicity_score(model: SentenceModel, text: Column) -> Column:
    """A column with the toxicity of each whole text, from 0 to 1; null texts score as empty ones."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score(F.coalesce(text, F.lit("")))


def offending_sentences(model: SentenceModel, text: Column) -> Column:
    """An array of the sentences that make a text toxic: their probability and place."""

    @F.pandas_udf("array<struct<probability: double, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("probability", "start", "end"), s, strict=True)) for s in model.offending(t)])

    return find(F.coalesce(text, F.lit("")))
