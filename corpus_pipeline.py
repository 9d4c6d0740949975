"""From raw documents to token ids, in stages that each leave a table behind.

Poor texts go first, then near-duplicates and documents with benchmark items. Secrets in what is
left are blotted out before the texts are tokenised. Every stage reads what the one before
has written, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import decontaminate, quality, secrets, sentencepiece, simhash
from clickflow.llm.queries import tokenizer_file
from clickflow.session import run_dir
from clickflow.tables import load


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, load(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Document ids with the piece ids of their texts."""
    return sentencepiece.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = load(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
