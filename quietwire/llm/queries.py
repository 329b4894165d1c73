"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one DataFrame over the whole
table.  Long texts and lists are reduced to digests, so results can be compared
without keeping the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.llm import (decontamination, exact_dedup, language_id, language_model, line_dedup, packing, personal_data,
                           simhash, substring_dedup, superminhash, url_filter)

#: Host rules of the crawl; everything else is judged by its words.
CRAWL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

#: The exact duplicates in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out(folds: int) -> Column:
    """One of ``folds`` parts, drawn by a checksum of the id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = language_id.train(docs, ~F.col("held_out"))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies, up to white space, and which one stays."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers, and credentials."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier document holds."""
    return line_dedup.remove_repeated_chunks(_documents(spark, data_dir)).select("doc_id", "text", "n_removed")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), CRAWL_RULES)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    docs = _documents(spark, data_dir)
    scores = language_model.score_texts(docs, ~_held_out(7))
    return scores.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_contamination(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces placed in sequences of 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(_documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal word sequences."""
    return simhash.near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document remains without 50-byte strings of earlier documents."""
    return substring_dedup.remove_repeated_strings(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles, and which one of each stays."""
    return superminhash.near_duplicates(_documents(spark, data_dir), percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
