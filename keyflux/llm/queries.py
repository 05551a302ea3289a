"""Ready-made queries over a folder of corpus tables, each ``f(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import (
    bpe,
    bytestrings,
    decontamination,
    filters,
    mixing,
    privacy,
    sharding,
    simhash,
    substrings,
    tokens,
    topk,
    toxicity,
)
from keyflux.session import run_folder

SHARDS = 8
#: Shares of the tokens kept that go to well-written text and to the rest.
QUALITY_MIX = {"high": 0.95, "low": 0.05}


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding against all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    terms = vectors.select("vec_id", topk.scaled_terms(F.col("embedding")).alias("terms"))
    found = topk.search(terms, F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, with their place in the shard."""
    placed = sharding.manifest(documents(spark, base_dir), SHARDS, run_folder(spark, "slot_map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, base_dir), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of fifty words that an earlier document has."""
    kept = substrings.drop_repeats(documents(spark, base_dir), size=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that also start earlier."""
    kept = bytestrings.drop_repeats(documents(spark, base_dir), size=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a third of them."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, label`` with the domains of :data:`QUALITY_MIX`."""
    label = F.when(F.col("quality") == 1, "high").when(F.col("quality") == 0, "low")
    return spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", label.alias("label"))


def quality_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling rates of all documents for a mix of 95 % well-written text."""
    return mixing.mix(documents(spark, base_dir), quality_labels(spark, base_dir), QUALITY_MIX)


def tokens_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = documents(spark, base_dir).withColumn("sections", tokens.line_lengths(F.col("text")))
    return tokens.count_by_section(docs, tokens.vocabulary_path())


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return decontamination.find_leaks(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with the words that give it away."""
    kinds = [kind.name for kind in privacy.KINDS]
    return privacy.find_spans(documents(spark, base_dir)).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(privacy.listed(*kinds).cast("binary"), 256).alias("base_sha256"),
        privacy.listed(*kinds, privacy.TERM).alias("spans"),
    )


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all orders of the filters."""
    return filters.audit(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def encoded_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    found = bpe.encode(documents(spark, base_dir), bpe.vocabulary_path())
    return found.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
