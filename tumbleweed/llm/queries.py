"""The operators applied to whole tables. Each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tumbleweed.llm import (
    decontamination,
    id_files,
    licenses,
    neighbours,
    quality,
    repeats,
    secrets,
    sentencepiece_codec,
    simhash,
    token_counts,
    whitening,
)
from tumbleweed.llm.arrow import tokenizer_file


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    return sentencepiece_codec.encode_documents(read(spark, tables_dir, "documents"), model)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.sampled_queries(read(spark, tables_dir, "embeddings"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without byte strings that also occur elsewhere."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items, edited copies included."""
    return decontamination.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, told apart from copied examples."""
    return secrets.scan_documents(read(spark, tables_dir, "documents"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 2048."""
    return token_counts.document_lengths(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.score_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and class of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def id_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the files of token ids."""
    return id_files.encode_corpus(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, and licence notices in it."""
    return licenses.scan_documents(read(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight leading components of all, with unit variance."""
    return whitening.whiten(read(spark, tables_dir, "embeddings"))
