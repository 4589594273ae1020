"""Prepare a document corpus for training: filter, deduplicate, mix and encode.

Each stage takes a session, the documents that the stage before it left and
the folder with all tables. Its result is written to the shared folder and read
again, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.llm import exact_dedup, language_id, mixing, near_dedup, queries, sentencepiece_codec
from shopledger.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without letters or in no known language."""
    return language_id.documents_in_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.distinct_documents(docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as SentencePiece ids."""
    return sentencepiece_codec.encode_documents(docs, queries.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near deduplication", no_near_duplicates),
    ("source mixing", mixed_sources),
    ("sentencepiece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
