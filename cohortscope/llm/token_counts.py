"""Count the tokens of texts under a byte-level pair encoding, merging many words at once in numpy arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tokens import WordMemo

TOKEN_LIMIT = 512
#: How byte-level vocabularies of this family split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next free one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class RankMerger:
    """Byte-pair merging of whole batches: every word applies its own lowest-ranked pair in the same step."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def symbols(self, words: list[str]) -> np.ndarray:
        """How many symbols are left of each pre-token when no pair of it can be merged any more."""
        packed = [w.encode() for w in words]
        counts = np.array([len(p) for p in packed], dtype=np.int64)
        sym = self.byte_ids[np.frombuffer(b"".join(packed), dtype=np.uint8)]
        seq = np.repeat(np.arange(len(words)), counts)
        while len(sym) > 1:
            key = sym[:-1] * self.size + sym[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (seq[:-1] == seq[1:]), self.ranks[at], len(self.keys))
            rank = np.append(rank, len(self.keys))
            first = np.flatnonzero(np.append(True, seq[1:] != seq[:-1]))
            length = np.diff(np.append(first, len(seq)))
            low = np.minimum.reduceat(rank, first)
            going = low < len(self.keys)
            hit = np.repeat(going, length) & (rank == np.repeat(low, length))
            # of equal neighbours such as a-a-a only every second pair merges, counted from the left
            where = np.flatnonzero(hit)
            if not len(where):
                break
            runs = np.append(True, np.diff(where) > 1)
            from_start = np.arange(len(where)) - np.flatnonzero(runs)[np.cumsum(runs) - 1]
            where = where[from_start % 2 == 0]
            sym[where] = self.merged[rank[where]]
            counts -= np.bincount(seq[where], minlength=len(counts))
            keep = np.repeat(going, length)  # finished words leave
            keep[where + 1] = False
            sym, seq = sym[keep], seq[keep]
        return counts

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        words, owner, extra = [], [], [0] * len(texts)
        for i, text in enumerate(texts):
            plain = [text]
            if self.special and self.special.search(text):
                plain = self.special.split(text)
                extra[i] = len(plain) - 1
            for piece in plain:
                found = SPLIT.findall(piece)
                words += found
                owner += [i] * len(found)
        total = np.bincount(owner, weights=self.symbols(words), minlength=len(texts)) if words else np.zeros(len(texts))
        return (total.astype(np.int64) + np.array(extra, dtype=np.int64)).tolist()


_COUNTERS: dict[str, WordMemo] = {}


def counter(path: str) -> WordMemo:
    """This process's token counts of words for one vocabulary file."""
    if path not in _COUNTERS:
        _COUNTERS[path] = WordMemo(RankMerger(path).counts)
    return _COUNTERS[path]


def token_counts(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    Null and empty texts have no bytes and no tokens. Rows are independent: repeated ones give
    repeated results, an empty table an empty one. No token is added at the start or end.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = counter(vocabulary)
        for b in batches:
            n = [sum(memo.values(t)) if t else 0 for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "n_bytes": b["n_bytes"], "n_tokens": n, "over_limit": [x > limit for x in n]})

    text = F.coalesce("text", F.lit(""))
    # ids travel as text, as pandas would round large ones next to a null
    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInPandas(run, "doc_id string, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))
