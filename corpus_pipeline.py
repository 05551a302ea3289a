"""From raw documents to sharded training data, one stage after the other.

Each stage works on what the one before it kept, written in between, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm import decontamination, mixing, sharding, simhash, toxicity
from keyflux.llm.queries import QUALITY_MIX, SHARDS, documents, quality_labels
from keyflux.llm.tables import written
from keyflux.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.train(docs, labels))
    return without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_first(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thinned out to the target shares of well and badly written text."""
    return without(docs, mixing.mix(docs, quality_labels(spark, sf_dir), QUALITY_MIX).where("not kept"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With the shard of every document."""
    return sharding.assign(docs, SHARDS, run_folder(spark, "slot_map"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_quality),
    ("sharding", shard),
]


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
