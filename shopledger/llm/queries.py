"""The corpus operators applied to whole tables with their production parameters.

Each function takes a session and the folder that holds the table files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import exact_dedup, language_id, license_scan, mixing, near_dedup, neighbours
from shopledger.llm import passage_dedup, sentencepiece_codec, substring_dedup, token_files
from shopledger.session import new_run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose three-word shingle sets are 85% alike, grouped over links."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document."""
    docs = _table(spark, root, "documents")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words")), F.col("words"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones."""
    return substring_dedup.remove_repeats(_table(spark, root, "documents")).drop("kept")


def token_file_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read place, length and checksum of each back."""
    path = f"{new_run_dir(spark, 'token_files')}/tokens"
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode())
    return token_files.token_checksums(spark, path)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page."""
    return language_id.identify_pages(_table(spark, root, "pages"), _table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.scan_licenses(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with identical text and the one that stays."""
    copies = exact_dedup.find_copies(_table(spark, root, "documents").select("doc_id", "text"))
    return copies.select("doc.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return sentencepiece_codec.encode_documents(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_word_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a checksum of the others."""
    left = passage_dedup.remove_passages(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
