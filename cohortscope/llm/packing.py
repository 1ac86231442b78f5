"""Pack documents into fixed-length training sequences with an even attention cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tokens import ROOM, encode

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Tokens gathered before a round of packing, which bounds a task's memory.
ROUND_TOKENS = 4_000_000
#: Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n, for the dense layers and for attention.
LINEAR, QUADRATIC = 1.0, 1.0 / 2048

SCHEMA = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def assign(lengths: list[int], sizes: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences of the given sizes, whose sum is at most that of ``lengths``, without gaps.

    Documents go in descending order to the sequence with the lowest cost so far that has room; what
    exceeds its room goes on to the next one. Returns (document, start, length, sequence, offset).
    """
    open_ones = [(0.0, s, 0) for s in range(len(sizes))]
    heapq.heapify(open_ones)
    out = []
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc] and open_ones:
            cost, seq, used = heapq.heappop(open_ones)
            n = min(lengths[doc] - start, sizes[seq] - used)
            out.append((doc, start, n, seq, used))
            start += n
            if used + n < sizes[seq]:
                heapq.heappush(open_ones, (cost + LINEAR * n + QUADRATIC * n * n, seq, used + n))
    return out


def _powers(n: int) -> list[int]:
    """``n`` as a sum of different powers of two, largest first."""
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, room: int = ROOM) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and cut them into sequences of ``sequence_tokens``.

    Each task packs what it reads, in rounds of bounded size, so there is no shuffle; what a round
    leaves over enters the next one. The rest of a task's last round fills shorter sequences whose
    lengths are powers of two, so no sequence needs padding. Returns a row per piece: the document,
    where the piece starts among its ids, its length, the CRC-32 of its ids (little-endian unsigned
    32-bit), the document's ids in all, the sequence, the offset there, and the ids themselves.

    Null and empty texts are one end id; a repeated row is packed again; an empty table gives no
    pieces. Very long documents span as many sequences as they need. ``room`` bounds the bytes of encoded
    words that a process keeps; with less, more words are encoded again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, made = TaskContext.get().partitionId() << 40, 0
        waiting: list[tuple[int, int, bytes, int]] = []  # document, ids before this part, ids, ids in all
        held = 0

        def round_of(sizes: list[int]) -> pd.DataFrame:
            nonlocal waiting, held, made
            rows, done = [], [0] * len(waiting)
            for d, start, n, seq, offset in assign([len(w[2]) // 4 for w in waiting], sizes):
                doc, before, ids, total = waiting[d]
                part = ids[4 * start : 4 * (start + n)]
                rows.append((doc, before + start, n, zlib.crc32(part), total, base + made + seq, offset, part))
                done[d] = start + n
            waiting = [(w[0], w[1] + k, w[2][4 * k :], w[3]) for w, k in zip(waiting, done, strict=True) if 4 * k < len(w[2])]
            made += len(sizes)
            held -= sum(sizes)
            return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

        end = end_id.to_bytes(4, "little")
        for b in batches:
            for doc, text in zip(b["doc_id"], b["text"], strict=True):
                ids = encode(tokenizer, text, room) + end
                waiting.append((doc, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                if held >= ROUND_TOKENS:
                    yield round_of([sequence_tokens] * (held // sequence_tokens))
        if held:
            yield round_of([sequence_tokens] * (held // sequence_tokens) + _powers(held % sequence_tokens))

    # ids travel as text, as pandas would round large ones next to a null
    texts = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(run, SCHEMA).withColumn("doc_id", F.col("doc_id").cast("long"))
