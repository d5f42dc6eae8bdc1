"""From raw documents to packed training sequences, one stored stage at a time.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept. ``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.llm import jobs
from rebuy.llm.decontamination import clean_documents
from rebuy.llm.near_duplicates import distinct_documents
from rebuy.llm.packing import pack_documents
from rebuy.llm.quality_rules import good_documents
from rebuy.llm.repeated_passages import without_repeats
from rebuy.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of over 50 words that also stand earlier in the corpus, and of
    400 bytes, which text without blanks reaches in fewer words."""
    return without_repeats(docs, n_words=51)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("repeated passages", cut_repeats), ("decontamination", decontaminate), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
