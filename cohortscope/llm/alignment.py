"""Align the tokens of two tokenizers on the same texts, and count which token pairs go together.

Both tokenizers cut a text's bytes into tokens. Every token points to the farthest-right token of the
other tokenizer that it overlaps, and following these pointers leads to the first byte where both end a
token. Jumping over ever longer distances (each token takes its successor's successor) finds that place
for all tokens at once, and tokens that arrive at the same place form a group.

A corpus repeats its words, so each task aligns a word once and describes documents as lists of words.
Tasks hand on chunks of documents together with the chunk's distinct token pairs. Only those pairs are
shuffled to be counted over the corpus, and they return to their chunk with the counts.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import kept

#: A chunk ends after the document in which it reaches this many words, distinct words or characters in distinct words.
CHUNK_WORDS, CHUNK_DISTINCT, CHUNK_CHARS = 2_000_000, 250_000, 16_000_000
#: New words that are encoded and aligned together.
BATCH_WORDS = 20_000
SPACE = "▁"
#: How byte-level vocabularies split text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def words_of(text: str) -> list[str]:
    """Cut a text at single spaces between visible characters, where no token of either tokenizer goes on."""
    return re.split(r"(?<=\S) (?=\S)", text) if re.search(r"\s\s|\A\s|\s\Z|[^\S ]", text) else text.split(" ")


def byte_of_character() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_level(path: str):
    """A byte-level tokenizer file's encoder, which takes special tokens for plain text, and the bytes of each of its ids.

    Ids rise in the order of the merges, so they serve as ranks for the faster of two encoders of such vocabularies.
    """
    from tiktoken import Encoding

    spec, byte = json.loads(Path(path).read_text(encoding="utf-8")), byte_of_character()
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    table = [b""] * (1 + max(spec["model"]["vocab"].values()))
    for token, i in ranks.items():
        table[i] = token
    return Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, table


@cache
def word_pieces(path: str):
    """A SentencePiece model's encoder and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    return lambda texts: model.encode(texts, num_threads=1), table


def terminal(successor: np.ndarray) -> np.ndarray:
    """Where each element arrives that follows ``successor`` until an element points to itself."""
    while not np.array_equal(further := successor[successor], successor):
        successor = further
    return successor


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the tokens of two cuts of the same bytes, given by the offsets where their tokens end.

    Returns the group of each A token and of each B token, numbered from 0 in order, and the pairs of
    tokens that share a byte, as positions in A and in B.
    """
    a, b = len(ends_a), len(ends_b)
    last_b, last_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    onward = np.where(ends_a[last_a] == ends_b, a + np.arange(b), last_a) if b else last_a
    at = terminal(np.concatenate([a + last_b, onward]))
    group = np.unique(at, return_inverse=True)[1]
    first_b = np.searchsorted(ends_b, np.append(0, ends_a)[:-1], side="right")
    n = last_b - first_b + 1
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return group[:a], group[a:], np.repeat(np.arange(a), n), np.repeat(first_b, n) + nth


class Chunk:
    """Documents as lists of words, and each distinct word's tokens, groups and linked pairs."""

    def __init__(self, tokenizer_a: str, tokenizer_b: str):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = byte_level(tokenizer_a), word_pieces(tokenizer_b)
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.words: dict[str, int] = {}
        self.new: list[str] = []
        self.groups: list[str] = []
        self.figures = [np.zeros((0, 5), dtype=np.int64)]  # per word: usable, A tokens, B tokens, groups, links
        self.pairs = [np.zeros(0, dtype=np.int64)]
        self.docs: list[tuple] = []
        self.chars, self.held = 0, 0

    def full(self) -> bool:
        return self.held >= CHUNK_WORDS or len(self.words) >= CHUNK_DISTINCT or self.chars >= CHUNK_CHARS

    def learn(self) -> None:
        """Encode and align the words that came since the last call."""
        new, self.new = self.new, []
        texts = [(" " + w).encode() for w in new]
        ids_a, ids_b = [self.encode_a(" " + w) for w in new], self.encode_b(new)
        whole = np.ones(len(new), dtype=bool)
        for i, (text, a, b) in enumerate(zip(texts, ids_a, ids_b, strict=True)):
            if not (b"".join([self.bytes_a[t] for t in a]) == text == b"".join([self.bytes_b[t] for t in b])):
                whole[i], ids_a[i], ids_b[i] = False, [], []
        n_a, n_b = (np.array([len(x) for x in ids], dtype=np.int64) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.array([i for x in ids for i in x], dtype=np.int64) for ids in (ids_a, ids_b))
        group_a, group_b, link_a, link_b = align(np.cumsum(self.size_a[flat_a]), np.cumsum(self.size_b[flat_b]))
        word_a, word_b = np.repeat(np.arange(len(new)), n_a), np.repeat(np.arange(len(new)), n_b)
        starts = np.append(True, group_a[1:] != group_a[:-1])[: len(group_a)]
        n_groups = np.bincount(word_a[starts], minlength=len(new))
        self.figures.append(np.column_stack([whole, n_a, n_b, n_groups, np.bincount(word_a[link_a], minlength=len(new))]))
        self.pairs.append(flat_a[link_a] * len(self.bytes_b) + flat_b[link_b])
        # A and B ids in the order of their groups, each followed by what separates it from the next
        ends_a, ends_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        marks = [f"{i}{'|' if end else ','}" for i, end in zip(flat_a.tolist(), ends_a.tolist(), strict=True)]
        marks += [f"{i}{';' if end else ','}" for i, end in zip(flat_b.tolist(), ends_b.tolist(), strict=True)]
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        marks = [marks[i] for i in order.tolist()]
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        self.groups += ["".join(marks[i:j]) for i, j in zip(cuts, cuts[1:])]

    def add(self, doc_id: int | None, text: str | None) -> None:
        parts = words_of(text) if text else []
        if new := [w for w in dict.fromkeys(parts) if w not in self.words]:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
            self.chars += sum(map(len, new))
            self.new += new
            if len(self.new) >= BATCH_WORDS:
                self.learn()
        self.docs.append((doc_id, np.fromiter(map(self.words.__getitem__, parts), dtype=np.int64, count=len(parts))))
        self.held += len(parts)

    def packed(self) -> bytes:
        """Everything the second pass needs, as one block of arrays."""
        self.learn()
        figures = np.concatenate(self.figures)
        rows, digests, listed = [], [], []
        for doc_id, own in self.docs:
            totals = figures[own].sum(axis=0)
            if not len(own) or totals[0] < len(own):
                own, totals = own[:0], np.zeros(5, dtype=np.int64)
            text = "".join(map(self.groups.__getitem__, own.tolist()))[:-1]
            rows.append((doc_id or 0, doc_id is not None, len(own), *totals[1:]))
            digests.append(sha256(text.encode()).hexdigest() if text else "")
            listed.append(own)
        doc_words = np.concatenate([np.zeros(0, dtype=np.int64), *listed])
        pairs, links = np.unique(np.concatenate(self.pairs), return_inverse=True)
        uses = np.repeat(np.bincount(doc_words, minlength=len(figures)), figures[:, 4])
        counts = np.bincount(links, weights=uses, minlength=len(pairs)).astype(np.int64)
        out = io.BytesIO()
        np.savez(
            out, docs=np.array(rows, dtype=np.int64).reshape(-1, 7), digests=np.array(digests, dtype="S64"), words=doc_words.astype(np.uint32),
            links=links.astype(np.uint32), word_links=figures[:, 4], pairs=pairs, counts=counts,
        )
        return out.getvalue()


def _scored(state: dict[str, np.ndarray], counts: np.ndarray, best: np.ndarray) -> pd.DataFrame:
    """Result rows of a chunk, from the corpus-wide count of each of its pairs and whether that is the B id's highest."""
    words, ends = state["words"], np.concatenate([[0], np.cumsum(state["docs"][:, 2])])
    per_word = np.concatenate([[0], np.cumsum(state["word_links"])])
    sums = []
    for value in (best, counts):
        by_link = np.concatenate([[0], np.cumsum(value[state["links"]], dtype=np.int64)])
        by_word = np.concatenate([[0], np.cumsum((by_link[per_word[1:]] - by_link[per_word[:-1]])[words], dtype=np.int64)])
        sums.append(by_word[ends[1:]] - by_word[ends[:-1]])
    doc_id, known, _, n_a, n_b, n_groups, n_links = state["docs"].T
    ids = pd.array(doc_id, dtype="Int64")
    ids[known == 0] = pd.NA
    columns = [ids, n_a, n_b, n_groups, n_links, *sums, np.char.decode(state["digests"], "ascii")]
    return pd.DataFrame(dict(zip([c.split()[0] for c in RESULT.split(", ")], columns, strict=True)))


def align_tokenizers(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B) on every text.

    A reads each text after a space, as B adds one itself; special tokens inside texts are plain text.
    Returns per row of ``docs`` its ``doc_id`` and

    * ``n_a``, ``n_b``: tokens; ``n_groups``: parts between offsets where tokens of both end;
    * ``n_links``: pairs of an A and a B token that share a byte;
    * ``count_sum``: over these links, how many links of the corpus hold the same two ids; ``n_best``:
      links for which no other A id is linked more often with the B id (ties count);
    * ``groups_sha256``: digest of the groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have zeros and an
    empty digest. Repeated rows count once each. Ids may be null or repeat, and other columns are ignored.
    An empty table gives an empty result. A very long text is held whole by one task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, made = TaskContext.get().partitionId() << 32, 0
        chunk = Chunk(tokenizer_a, tokenizer_b)

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"chunk": pa.array([base + made], pa.int64()), "state": pa.array([chunk.packed()], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                chunk.add(doc_id.as_py(), text.as_py())
                if chunk.full():
                    yield handed_on()
                    chunk, made = Chunk(tokenizer_a, tokenizer_b), made + 1
        if chunk.docs:
            yield handed_on()

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, data in zip(b["chunk"], b["state"], strict=True):
                with np.load(io.BytesIO(data)) as state:
                    yield pd.DataFrame({"chunk": name, "pair": state["pairs"], "n": state["counts"]})

    def score(chunk: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        with np.load(io.BytesIO(chunk["state"].iloc[0])) as packed:
            state = dict(packed)
        counted = counted.sort_values("pair")
        return _scored(state, counted["total"].to_numpy(dtype=np.int64), counted["best"].to_numpy(dtype=np.int64))

    chunks = kept(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "chunk long, state binary"))
    pairs = chunks.mapInPandas(pairs_of, "chunk long, pair long, n long")
    b_id = F.col("pair") % len(word_pieces(tokenizer_b)[1])
    totals = kept(pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b_id", b_id))
    highest = totals.groupBy("b_id").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "b_id").select("pair", "total", (F.col("total") == F.col("highest")).cast("int").alias("best"))
    counted = pairs.select("chunk", "pair").join(judged, "pair")
    return chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(score, RESULT)
