"""Prepare ``documents`` for training: drop toxic ones and near copies, cut repeated passages, mix sources, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes every stage's result
as Parquet in the shared folder and hands what it reads back to the next one, so a lost executor never
costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import mixing, packing, queries, repeats, simhash, tokens, toxicity
from cohortscope.session import shared_dir

#: Tokens of the final mix as a share of those that reach it; the rest comes off the sources above their weight.
MIX_SIZE = 0.9
#: Bytes of encoded words that a process keeps while packing; it may still hold memory of the stages before.
WORD_ROOM = 60_000_000


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the rejection threshold; texts stay as they are."""
    model = toxicity.train(docs, queries.table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.REJECT_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of SimHash near-duplicates: the one with the smallest id, or one of them if that repeats."""
    # written once, as the numbers must be the same each time the rows are read
    numbered = f"{shared_dir(spark, 'cohortscope', 'pipeline', uuid.uuid4().hex)}/numbered"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    groups = simhash.simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    named = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have; bytes of a character cut in half go too."""
    no_text = max(docs.columns, key=len) + "_null"  # longer than any other name, so it clashes with none
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = repeats.remove_repeats(docs.withColumn(no_text, F.col("text").isNull()), others=[*others, no_text])
    cut = found.withColumn("text", F.when(~F.col(no_text), F.when(F.col("n_removed") > 0, _readable(F.col("left"))).otherwise(F.col("left").cast("string"))))
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def _readable(data: Column) -> Column:
    """Bytes as text, without those that form no character."""
    return F.regexp_replace(F.make_valid_utf8(data.cast("string")), "�", "")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix, each at most once, so only sources above their weight lose some."""
    chosen = mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, size=MIX_SIZE, max_epochs=1)
    left_out = chosen.where("epochs = 0").select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, a row per piece."""
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"), room=WORD_ROOM)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = shared_dir(spark, "cohortscope", "pipeline", uuid.uuid4().hex)
    docs = queries.table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
