"""Jobs over the tables of a corpus folder, one for each operator of this package.

Each takes a session and the folder that holds ``documents``, ``pages``, ``conversations`` and
``benchmark`` as Parquet tables, and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (backoff_scores, chat, decontamination, language_id, near_duplicates,
                         packing, quality_rules, ranked_search, secret_scan, sharding, url_filter,
                         warc)
from farebox.session import new_run_dir

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed forms, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("novel").alias("n_novel"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether its label was kept from training."""
    documents = _table(spark, folder, "documents")
    found = language_id.predict_languages(documents, language_id.train(documents))
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), packing.tokenizer_file())


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are at least 85 % similar, and the one of each to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.find_leaks(_table(spark, folder, "documents"),
                                      _table(spark, folder, "benchmark"))


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations in ChatML, without the snapshots that longer ones continue."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """An allow or block verdict for the URL of every page."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document by the counts of the whole corpus."""
    return backoff_scores.score_documents(_table(spark, folder, "documents"),
                                          packing.tokenizer_file())


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_stop_words")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24 and place in it, and its shard once there are 25."""
    return sharding.shard_documents(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are lexically closest to each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, and list the records that the files then hold."""
    path = new_run_dir(spark, "archives")
    warc.archive_pages(_table(spark, folder, "pages"), path)
    return warc.archived_pages(warc.read_archives(spark, path))
