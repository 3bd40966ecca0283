"""The corpus operators applied to a folder of tables, each as a function of ``(spark, folder)``.

Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerograph.llm.embedding_dedup import link_embeddings
from aerograph.llm.exact_search import nearest_vectors
from aerograph.llm.language_id import identify_languages
from aerograph.llm.license_scan import scan_licenses
from aerograph.llm.line_dedup import remove_duplicate_lines
from aerograph.llm.packing import pack_documents
from aerograph.llm.piece_bpe import piece_digests
from aerograph.llm.quality_classifier import classify_quality
from aerograph.llm.quality_rules import judge_documents
from aerograph.llm.simhash_dedup import simhash_groups
from aerograph.llm.whitening import whiten_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with equal and similar lines reduced to their first occurrence."""
    return remove_duplicate_lines(_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's piece ids and of the text decoded from them."""
    return piece_digests(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.9."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the rules' verdict for every document."""
    return judge_documents(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Co-trained quality score of every document."""
    return classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its table's eight leading principal components."""
    return whiten_vectors(_table(spark, folder, "embeddings"))
