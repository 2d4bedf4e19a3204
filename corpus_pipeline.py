"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm import bpe, decontaminate, jobs, ngram_join, pii, quality
from eventlane.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality rules, weighed by their learned accuracies, find good."""
    measured = quality.with_metrics(docs)
    scored = quality.score_quality(measured, quality.default_rules(F.col("metrics")))
    return scored.where(~jobs.base_failed(F.col("metrics")) & (F.col("quality") >= 0.5)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    masked = docs.withColumn("text", pii.mask(F.col("text"), pii.learn_field(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in place of its text."""
    ids = bpe.encode(F.col("text"), jobs.vocabulary(), spark)
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
