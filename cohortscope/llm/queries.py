"""The corpus queries with their production settings; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import alignment, lattice, mixing, nearest, packing, quality_rules, repeats, simhash, token_counts, token_files, tokens, toxicity, vector_dedup
from cohortscope.session import shared_dir

#: Target weights of the mix. Sources not named share their language's budget evenly.
MIX_WEIGHTS = {
    "domain": {"crawl": 0.3, "curated": 0.7},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_levels() -> dict[str, Column]:
    """The tree that mixing follows: the broad crawl against curated sources, then languages, then sources."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("curated")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def _remainder(by: int) -> Column:
    """A document's fold: the CRC-32 of its id, modulo ``by``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % by


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many epochs of each document enter a corpus as large as the present one, mixed to the target weights."""
    return mixing.mix(table(spark, data_dir, "documents"), mix_levels(), MIX_WEIGHTS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return vector_dedup.vector_groups(table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on two thirds of the labelled ones."""
    docs, held_out = table(spark, data_dir, "documents"), _remainder(3) == 1
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    groups = simhash.simhash_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 2048."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokens.tokenizer_path("word_bpe_49k.json"))
    return pieces.drop("ids")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies, with a checksum of its ids."""
    folder = shared_dir(spark, "cohortscope", "token_files", uuid.uuid4().hex)
    parts = token_files.write_token_files(table(spark, data_dir, "documents"), folder, tokens.tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder, parts)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokens.tokenizer_path("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a subword lattice learned from six sevenths of them."""
    docs, held_out = table(spark, data_dir, "documents"), _remainder(7) == 2
    scores = lattice.score_texts(docs, ~held_out, tokens.tokenizer_path("piece_bpe_32k.model"), group=F.col("lang"))
    return scores.withColumn("held_out", held_out)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth one."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that earlier documents have."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual each correspondence is."""
    paths = (tokens.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokenizers(table(spark, data_dir, "documents"), *paths)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like prose, by a table of thresholds."""
    return quality_rules.judge_quality(table(spark, data_dir, "documents"))
