"""Each operator as a job over a folder of tables, with the columns its users rely on."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlane.llm import bpe, decontaminate, language, main_text, merges, ngram_join, pii, quality, repeats, sharding, url_filter
from eventlane.session import materialize

SHARDS = 24

#: Whole hosts and parts of sites, then patterns of hosts that carry spam.
URL_RULES = [
    *url_filter.host_rule("net", "/", "block"),
    *url_filter.host_rule("example.net", "/en/", "allow"),
    *url_filter.host_rule("example.com", "/de/", "block"),
    *url_filter.host_rule("org", "/fr/", "allow"),
    *[url_filter.Glob(f"*.{name}**", "block") for name in ("spam-*", "cheap-pills.*", "casino-*")],
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hex(text: Column) -> Column:
    return F.sha2(text, 256)


def vocabulary() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    tokens = bpe.with_tokens(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def merged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document by the tokenizer file's own merges, and digests of its ids and decoded text."""
    tokenizer = merges.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = merges.with_tokens(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(F.col("decoded")).alias("decoded_sha256"),
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of 35 words found elsewhere, and a digest of the others."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", _hex(F.col("kept")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, changed numbers and names included."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and the group of near copies it belongs to."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24 and its place there, and its shard if there were one more."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, "doc_id", SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language predicted for every document, learned from two thirds of those with a known one."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    documents = documents.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    model = language.learn_languages(documents.where("not held_out"))
    return language.detect_language(documents.select("doc_id", "held_out", "text"), model).drop("text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = main_text.extract_text(pages, main_text.deduce_templates(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def base_failed(m: Column) -> Column:
    """Texts of fewer than 50 words, or with more than half of them in repeated three-word runs."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it is kept."""
    # The votes are counted before they are weighed, so the counts are read twice.
    measured = materialize(quality.with_metrics(_table(spark, folder, "documents").select("doc_id", "text")).drop("text"), "metrics")
    m = F.col("metrics")
    scored = quality.score_quality(measured, quality.default_rules(m))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id",
        *[m[c].alias(c) for c in counts],
        base_failed(m).alias("base_failed"),
        (~base_failed(m) & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def _spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", pii.find_personal_data(F.col("text"), pii.learn_field(documents)).alias("found"))
    base = F.col("found.base")
    return found.select(
        "doc_id",
        *[_count_kind(base, kind).alias(f"n_{kind}") for kind in pii.KINDS],
        _hex(_spans(base)).alias("base_sha256"),
        _spans(F.col("found.spans")).alias("spans"),
    )
