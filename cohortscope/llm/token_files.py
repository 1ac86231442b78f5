"""Token ids as flat binary files with 64-bit document offsets, and a reader that maps them into memory.

A data set is a folder of parts. Part ``n`` has ``part-n.ids`` (unsigned little-endian integers, 16 or
32 bits wide as the vocabulary needs), ``part-n.offsets`` (64-bit; where each document starts in the
part, and the part's length at the end) and ``part-n.docs`` (64-bit document ids). Parts follow each
other in document order, so the ids of all parts in a row are the corpus; ``parts`` is a small table
with the number of ids before each part.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscope.llm.tokens import encode, highest_id

END_ID = 0
WIDE_VOCABULARY = 1 << 16


def _at(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


#: Stands for a missing id in the files.
NO_ID = -(2**63)


def _write(fs: pafs.FileSystem, path: str, data: Iterator[bytes]) -> None:
    """A file appears under its name only when it is whole, whichever attempt of a task writes it."""
    with fs.open_output_stream(own := f"{path}.{uuid.uuid4().hex}") as out:
        for piece in data:
            out.write(piece)
    fs.move(own, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, add ``end_id``, and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``folder`` is a path or URI that all executors share. Null and empty texts hold the end id alone;
    rows with equal ``doc_id`` stay, next to each other, in the order of their texts; an empty table
    writes no part. Rows without an id come first. Returns the table of parts: ``part``, ``n_docs``, ``n_ids``, ``width`` in bytes,
    and ``base``, the ids in all parts before it.
    """
    width = 2 if max(highest_id(tokenizer), end_id) < WIDE_VOCABULARY else 4
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, ids, offsets = TaskContext.get().partitionId(), [], [0]
        fs, top = _at(folder)

        def pieces() -> Iterator[bytes]:
            for b in batches:
                for doc, text in zip(b["doc_id"], b["text"], strict=True):
                    packed = np.frombuffer(encode(tokenizer, text) + end, dtype="<u4")
                    ids.append(NO_ID if doc is None else int(doc))
                    offsets.append(offsets[-1] + len(packed))
                    yield packed.astype(f"<u{width}").tobytes()

        name = f"{top}/part-{part:05d}"
        _write(fs, f"{name}.ids", pieces())
        if ids:
            _write(fs, f"{name}.offsets", iter([np.array(offsets, dtype="<i8").tobytes()]))
            _write(fs, f"{name}.docs", iter([np.array(ids, dtype="<i8").tobytes()]))
            yield pd.DataFrame({"part": [part], "n_docs": [len(ids)], "n_ids": [offsets[-1]], "width": [width]})

    fs, top = _at(folder)
    fs.create_dir(top, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would round large ids next to a null
    table = f"{folder}/parts"
    ordered.mapInPandas(run, "part int, n_docs long, n_ids long, width int").write.parquet(table)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    return docs.sparkSession.read.parquet(table).withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _load(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """A row per document from the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers, whatever their width on disk.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, top = _at(folder)
        for p in (p for b in batches for p in b.itertuples()):
            name = f"{top}/part-{p.part:05d}"
            ids, offsets, docs = _load(fs, f"{name}.ids", f"<u{p.width}"), _load(fs, f"{name}.offsets", "<i8"), _load(fs, f"{name}.docs", "<i8")
            for at in range(0, len(docs), 10_000):
                o = np.asarray(offsets[at : at + 10_001])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(o[:-1], o[1:], strict=True)]
                own = docs[at : at + 10_000]
                named = pd.arrays.IntegerArray(np.array(own), np.asarray(own == NO_ID))
                yield pd.DataFrame({"doc_id": named, "start": p.base + o[:-1], "n_tokens": np.diff(o), "ids_crc32": sums})

    spread = parts.repartition(spark.sparkContext.defaultParallelism * 4, "part")
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
