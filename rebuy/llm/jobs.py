"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels``,
``benchmark``, ``conversations`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import (chat_format, decontamination, hard_negatives, license_scan, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, sharding,
                       token_alignment, token_files, toxicity)
from rebuy.session import fresh_output_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 16 shards of nearly equal bytes."""
    return sharding.sharding_report(_documents(spark, folder))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents of which at least 80% of the five-word passages agree."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents with a network that reads their bytes."""
    return quality_classifier.classify(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte of passages of 400 bytes that stand more than once."""
    return repeated_passages.removal_report(_documents(spark, folder))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count rule statistics and tell which documents are fit for training."""
    return quality_rules.quality_report(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of ten words that documents share with benchmark items."""
    return decontamination.contamination_report(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and report what can be read."""
    path = fresh_output_path(spark, "llm", "token_files")
    return token_files.token_report(_documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), end_id=2)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and report what can be read back."""
    return chat_format.chat_report(conversations)


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return packing.packing_report(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and notices in all documents."""
    return license_scan.license_notices(_documents(spark, folder))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Find which tokens of two tokenizers stand for the same text in all documents."""
    return token_alignment.alignment_report(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Find hard negatives for every fiftieth vector among all."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def find_toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents and locate their toxic sentences."""
    return toxicity.toxicity_report(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
