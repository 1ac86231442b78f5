"""Remove passages that an earlier document already has, found with run-length compressed text indexes.

Comparing every byte string of a corpus with all others would need one index over everything. Instead,
each document is cut into short overlapping sections named by an anchor: the smallest hash of the short
strings within a passage. Equal passages have equal anchors, wherever they are. Anchors that occur in a
single document rule out most of the corpus. The other sections meet by anchor, and an index over them
tells which passages an earlier document has.

Documents are dealt into chunks of a few megabytes. A chunk sends its anchors as packed blocks and gets back one
bit for each. Of equal sections within a chunk only the earliest travels on, so a passage that very many
documents share arrives at most once from each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.components import kept, renewed

#: A passage of this many bytes that an earlier document has is removed.
PASSAGE_BYTES = 50
ANCHOR_BYTES = 16
#: Bytes of text that one index covers; only a single anchor with more distinct sections exceeds it.
INDEX_BYTES = 400_000
#: Bytes of text in a chunk, and of text whose anchors are compared in one task.
CHUNK_BYTES, COMPARED_BYTES = 4_000_000, 64_000_000
NO_SOURCE = np.iinfo(np.int64).max

ROW = "place long, mark long"  # a document's place in the order of ids, and a hash of its text
SENT = f"anchor long, section binary, {ROW}, first long, last long"
SPANS = f"{ROW}, first long, last long"


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        x, span = np.minimum(x[: len(x) - step], x[step:]), span + step
    return x


def sections(text: bytes, passage: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text into sections, each with its anchor: (first byte, byte after the last, 48-bit hash).

    All passages that start in a section and have the minimum length lie within it, and its anchor is
    the smallest hash in each of them. Neighbours overlap. A text shorter than a passage has none.
    """
    if len(text) < passage:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint8), 8)
    words = np.ascontiguousarray(eight).view("<u8").ravel()
    hashes = words[: len(text) - ANCHOR_BYTES + 1] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[8 : 8 + len(hashes)]
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes >>= np.uint64(16)
    low = _lowest(hashes, passage - ANCHOR_BYTES + 1)
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    last = np.append(first[1:], len(low))
    if (last - first).max() > passage:  # a pattern that repeats itself can keep one anchor for long
        pieces = -(-(last - first) // passage)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, last = np.repeat(first, pieces) + nth * passage, np.repeat(last, pieces)
        last = np.minimum(last, first + passage)
    return first, last + passage - 1, low[first].astype(np.int64)


class RunLengthIndex:
    """A run-length compressed Burrows-Wheeler transform of many short texts, each with its source.

    Suffixes are ranked by prefix doubling; a text's end sorts before every byte, and equal suffixes in
    the order of their texts. Only runs are kept: where each starts, its byte, where its first entry
    leads, and the smallest source of any text that has the run's next ``passage`` bytes. Runs also end
    where those bytes change, so one sample serves a whole run.
    """

    def __init__(self, texts: list[bytes], sources: np.ndarray, passage: int = PASSAGE_BYTES):
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        ends = np.cumsum(lengths)
        n = int(ends[-1])
        # bytes move up by one, which UTF-8 leaves room for, and 0 is the end
        data = np.frombuffer(b"\xff".join(texts) + b"\xff", dtype=np.uint8) + np.uint8(1)
        left = np.repeat(ends, lengths) - np.arange(n)
        padded = np.append(data, np.zeros(8, dtype=np.uint8))
        code = np.zeros(n, dtype=np.uint64)
        for k in range(8):
            code = code << np.uint64(8) | np.where(left > k, padded[k : k + n], 0).astype(np.uint64)
        rank, depth, longest = self._ranks(code), 8, int(lengths.max())
        half = rank
        while depth < longest:
            later = np.where(left > depth, np.append(rank, np.zeros(depth, dtype=np.int64))[depth:] + 1, 0)
            rank, depth = self._ranks(rank * (n + 1) + later), 2 * depth
            if depth <= passage:
                half, known = rank, depth
        order = np.sort(rank * n + np.arange(n)) % n
        before = np.where(np.isin(order, ends - lengths), 0, data[order - 1])
        # two suffixes share a passage if they share its first and its last ``known`` bytes and all between
        same = left[order] > passage
        for shift in {*range(0, passage - known, known), passage - known}:
            part = half[np.minimum(order + shift, n - 1)]
            same[1:] &= part[1:] == part[:-1]
        same[0] = False
        same[1:] &= left[order[:-1]] > passage
        classes = np.flatnonzero(~same)
        owner = np.where(left[order] > passage, np.repeat(sources, lengths)[order], NO_SOURCE)
        smallest = np.minimum.reduceat(owner, classes)
        self.starts = np.flatnonzero(~same | np.append(True, before[1:] != before[:-1]))
        self.bytes = before[self.starts]
        leads = np.empty(n, dtype=np.int64)
        leads[np.argsort(before, kind="stable")] = np.arange(n)
        self.leads = leads[self.starts]
        self.sources = smallest[np.searchsorted(classes, self.starts, side="right") - 1]
        self.texts, self.longest = len(texts), longest

    @staticmethod
    def _ranks(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))
        return rank

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Read all texts backwards at once: (texts, bytes from the end, smallest source with the passage that starts there)."""
        own, place = np.arange(self.texts), np.arange(self.texts)  # the ends have the lowest ranks, in order
        for back in range(self.longest):
            run = np.searchsorted(self.starts, place, side="right") - 1
            source = self.sources[run]
            hit = source < NO_SOURCE
            yield own[hit], np.full(int(hit.sum()), back), source[hit]
            more = self.bytes[run] > 0
            own, place = own[more], (self.leads[run] + place - self.starts[run])[more]


def _packed(anchors: np.ndarray) -> bytes:
    """Sorted numbers with their bytes turned so that equal leading ones lie together, which compresses well."""
    return np.ascontiguousarray(anchors.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _rows(table: pa.Table, *columns: str) -> list[tuple]:
    """Some columns of a table as rows. A side without rows in a group comes without columns."""
    return list(zip(*(table[c].to_pylist() for c in columns), strict=True)) if len(table) else []


def _texts(chunk: pa.Table, copies: pa.Table) -> Iterator[tuple[int, int, bytes]]:
    """Place, mark and text of a chunk's documents, in the order of their ids and without whole copies of earlier ones."""
    known = set(_rows(copies, "place", "mark"))
    yield from sorted((r for r in _rows(chunk, "place", "mark", "text") if r[:2] not in known), key=lambda r: r[:2])


def _anchors(found: list[tuple], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's different anchors, in the order of the tasks that compare them, and how many go to each."""
    every = np.concatenate([np.zeros(0, dtype=np.int64), *[np.unique(f[2]) for f in found]])
    return every[np.lexsort((every, every % parts))], np.bincount(every % parts, minlength=parts)


def _met(rows: list[tuple[int, int, bytes]], found: list[tuple], shared: np.ndarray) -> pa.Table:
    """Sections with shared anchors, of equal ones the earliest, and the spans that these already cover in later documents."""
    out: list[tuple] = []
    earliest: dict[tuple[int, bytes], int] = {}
    for (place, mark, text), (first, last, keys) in zip(rows, found, strict=True):
        at = np.minimum(np.searchsorted(shared, keys), max(len(shared) - 1, 0))
        chosen = shared[at] == keys if len(shared) else np.zeros(len(keys), dtype=bool)
        covered = None
        for k, a, z in zip(keys[chosen].tolist(), first[chosen].tolist(), last[chosen].tolist(), strict=True):
            section = text[a:z]
            if earliest.setdefault((k, section), place) == place:
                out.append((k, section, place, mark, a, z))
            elif covered and a <= covered[5]:
                covered[5] = z
            else:
                covered = [-1 - (mark & 0xFFFFFFFF), None, place, mark, a, z]  # any task may pass it on
                out.append(covered)
    columns = list(zip(*out, strict=True)) if out else [[]] * 6
    types = (pa.int64(), pa.binary(), *[pa.int64()] * 4)
    names = [c.split()[0] for c in SENT.split(", ")]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types, strict=True)})


def _earlier(batches: Iterator[pd.DataFrame], passage: int) -> Iterator[pd.DataFrame]:
    """Spans that earlier documents have, from sections sorted by anchor, content and place."""
    texts: list[bytes] = []
    where: list[tuple[int, int, int]] = []
    size, fresh, last = 0, 0, None  # fresh: where the current anchor's texts begin

    def index() -> pd.DataFrame:
        places, rows, starts = (np.array(x, dtype=np.int64) for x in zip(*where, strict=True))
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        marks = []
        for own, back, source in RunLengthIndex(texts, places, passage).stream():
            hit = source < places[own]
            own, back = own[hit], back[hit]
            first = starts[own] + lengths[own] - back
            marks.append(pd.DataFrame({"place": places[own], "mark": rows[own], "first": first, "last": first + passage}))
        return _joined(pd.concat(marks))

    for b in batches:
        whole = []
        for anchor, text, place, row, start, end in b.itertuples(index=False, name=None):
            if text is None or (last is not None and anchor == last[0] and text == last[1] and place > last[2]):
                whole.append((place, row, start, end))
                continue
            if last is None or anchor != last[0]:
                if len(texts) == fresh + 1:  # all sections of this anchor are equal: nothing else to compare
                    size -= len(texts.pop())
                    where.pop()
                if size >= INDEX_BYTES:
                    yield index()
                    texts, where, size = [], [], 0
                fresh = len(texts)
            texts.append(text)
            where.append((place, row, start))
            size += len(text)
            last = (anchor, text, place)
        yield pd.DataFrame(whole, columns=["place", "mark", "first", "last"])
    if len(texts) > 1:
        yield index()


def _joined(marks: pd.DataFrame) -> pd.DataFrame:
    """Spans of each document with overlapping and touching ones made one."""
    marks = marks.sort_values(["place", "mark", "first"])
    if not len(marks):
        return marks
    place, row, first, last = (marks[c].to_numpy() for c in ("place", "mark", "first", "last"))
    other = np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))
    reach = marks.groupby(np.cumsum(other))["last"].cummax().to_numpy()
    at = np.flatnonzero(other | np.append(True, first[1:] > reach[:-1]))
    return pd.DataFrame({"place": place[at], "mark": row[at], "first": first[at], "last": np.maximum.reduceat(last, at)})


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text without some spans, and how many separate runs they make."""
    left, end, runs = [], 0, 0
    for first, last in sorted(spans):
        if first > end or not runs:
            left.append(text[end:first])
            runs += 1
        end = max(end, last)
    return b"".join([*left, text[end:]]), runs


def remove_repeats(docs: DataFrame, passage: int = PASSAGE_BYTES, others: list[str] | None = None) -> DataFrame:
    """Cut every passage of ``passage`` bytes or more that also starts in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, as they come in, so what one document loses does not protect
    another. Returns per row its ``doc_id``, the columns named in ``others``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``left``, the remaining bytes.

    Null texts are empty, and those shorter than a passage stay as they are; repeats within one document stay.
    Rows with equal ``doc_id`` don't take passages from each other, and rows without an id come after all
    others. Columns not named in ``others`` are ignored. An empty table gives an empty result. Very long texts are handled whole.
    """
    others = others or []
    text = F.coalesce("text", F.lit("")).cast("binary")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = (int(n_bytes // size) + 1 for size in (CHUNK_BYTES, COMPARED_BYTES))
    kept_columns = [F.col(c).alias(f"other_{i}") for i, c in enumerate(others)]
    read = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_SOURCE)).alias("place"), F.xxhash64(text).alias("mark"),
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *kept_columns,
    )

    def chunk_of(rows: DataFrame) -> DataFrame:
        return rows.withColumn("chunk", F.pmod(F.xxhash64("place", "mark"), F.lit(chunks)).cast("int"))

    # exact copies of a whole text need no index: all but the first are covered
    named = read.select("place", "mark", F.md5("text").alias("digest"), F.octet_length("text").cast("long").alias("last"))
    firsts = kept(named.groupBy("digest").agg(F.min("place").alias("original")))
    copied = named.where(F.col("last") >= passage).join(firsts, "digest").where("place > original")
    copies = chunk_of(kept(copied.select("place", "mark", F.lit(0).cast("long").alias("first"), "last").distinct()))
    # every use of the texts has the same columns and partitioning, so Spark shuffles them once
    texts = chunk_of(read).groupBy("chunk")

    def mark(chunk: pa.Table, known: pa.Table) -> pa.Table:
        anchors, counts = _anchors([sections(t, passage) for _, _, t in _texts(chunk, known)], parts)
        used = np.flatnonzero(counts)
        blocks = np.split(anchors, np.cumsum(counts[used])[:-1]) if len(used) else []
        name = chunk["chunk"][0].as_py() if len(chunk) else 0
        return pa.table({"chunk": pa.array([name] * len(used), pa.int32()), "part": pa.array(used, pa.int32()), "block": pa.array(map(_packed, blocks), pa.binary())})

    def compare(blocks: pa.Table) -> pa.Table:
        own = [_unpacked(b) for b in blocks["block"].to_pylist()]
        _, which, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        shared = np.split(counts[which] > 1, np.cumsum([len(b) for b in own])[:-1])
        bits = [np.packbits(s).tobytes() for s in shared]
        return pa.table({"chunk": blocks["chunk"], "part": blocks["part"], "block": pa.array(bits, pa.binary())})

    def meet(chunk: pa.Table, notes: pa.Table) -> pa.Table:
        rows = list(_texts(chunk, notes.filter(notes["part"].is_null()) if len(notes) else notes))
        found = [sections(t, passage) for _, _, t in rows]
        anchors, counts = _anchors(found, parts)
        answers = dict(_rows(notes, "part", "block"))
        bits = [np.unpackbits(np.frombuffer(answers[p], dtype=np.uint8), count=counts[p]) for p in np.flatnonzero(counts).tolist()]
        shared = np.unique(anchors[np.concatenate(bits) > 0]) if bits else anchors
        return _met(rows, found, shared)

    def cut(chunk: pa.Table, marks: pa.Table) -> pa.Table:
        spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for place, row, first, last in _rows(marks, "place", "mark", "first", "last"):
            spans.setdefault((place, row), []).append((first, last))
        whole = _rows(chunk, "place", "mark", "text")
        done = [_without(t, spans[r]) if (r := (place, row)) in spans else (t, 0) for place, row, t in whole]
        sizes = np.array([(len(t), len(t) - len(left), runs) for (_, _, t), (left, runs) in zip(whole, done, strict=True)], dtype=np.int64).reshape(-1, 3).T
        out = {c: chunk[c] for c in ("doc_id", *(f"other_{i}" for i in range(len(others))))}
        out |= {c: pa.array(v) for c, v in zip(("n_bytes", "n_removed", "n_spans"), sizes, strict=True)}
        return pa.table(out | {"left": pa.array([left for left, _ in done], pa.binary())})

    blocks = texts.cogroup(renewed(copies).groupBy("chunk")).applyInArrow(mark, "chunk int, part int, block binary")
    answers = blocks.groupBy("part").applyInArrow(compare, "chunk int, part int, block binary")
    notes = answers.unionByName(copies.select("chunk", "place", "mark"), allowMissingColumns=True)
    sent = texts.cogroup(renewed(notes).groupBy("chunk")).applyInArrow(meet, SENT)
    sorted_by_anchor = sent.repartition("anchor").sortWithinPartitions("anchor", "section", "place")
    marks = chunk_of(sorted_by_anchor.mapInPandas(lambda b: _earlier(b, passage), SPANS)).unionByName(copies)
    carried = "".join(f"other_{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(others))
    result = texts.cogroup(renewed(marks).groupBy("chunk")).applyInArrow(cut, f"doc_id long, {carried}n_bytes long, n_removed long, n_spans long, left binary")
    return result.withColumnsRenamed({f"other_{i}": c for i, c in enumerate(others)})
