"""The operators as jobs over a folder of tables: each takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (codes, licenses, line_dedup, neighbours, packing, passages, pii, quality, simhash, subwords, toxicity,
                         vectors)
from vitrine.session import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in sequences of at most 2048 tokens."""
    return packing.packing_report(_table(spark, tables_dir, "documents"), max_tokens=2048)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that at least ten documents hold, dropped everywhere."""
    return line_dedup.line_dedup_report(_table(spark, tables_dir, "documents"), min_documents=10, min_length=1)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, addresses, cards, phone numbers and more in every document."""
    return pii.pii_report(_table(spark, tables_dir, "documents"))


def find_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long passages that several documents share."""
    return passages.shared_passages(_table(spark, tables_dir, "documents"))


def segment_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword ids of every document with a tenth of the merges skipped."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subwords.segmentation_report(_table(spark, tables_dir, "documents"), model, seed=1, dropout=0.1)


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vectors.link_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_report(_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors as eight codebook entries each, with the error this makes."""
    return codes.compression_report(_table(spark, tables_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return neighbours.nearest_rows(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
