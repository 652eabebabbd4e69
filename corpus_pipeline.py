"""Prepares documents for training a language model, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what is kept of ``docs``; ``run`` writes the
result of each as a table under ``spark.checkpoint.dir`` and hands that to the next. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.llm import decontamination, quality, secrets, sentencepiece_codec, simhash
from tumbleweed.llm.arrow import quoted, tokenizer_file
from tumbleweed.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality.score(docs, model, "quality score")
    return scored.where(F.col("`quality score`") >= 0.5).select(*map(quoted, docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id.

    Rows that share an id are copies; one stays. Documents without an id go by their text.
    """
    by_text = -F.abs(F.xxhash64(F.coalesce("text", F.lit("")))) - 1
    keyed = docs.withColumn("near-duplicate key", F.coalesce(F.col("doc_id"), by_text))
    classes = simhash.near_duplicates(keyed.select(F.col("near-duplicate key").alias("doc_id"), "text"))
    first = classes.where("doc_id = component_id").select(F.col("doc_id").alias("near-duplicate key"))
    kept = keyed.join(first, "near-duplicate key", "left_semi").dropDuplicates(["near-duplicate key"])
    return kept.select(*map(quoted, docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    searched = decontamination.with_leaks(docs, benchmark, name="benchmark leaks")
    return searched.where(F.size("`benchmark leaks`") == 0).select(*map(quoted, docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
