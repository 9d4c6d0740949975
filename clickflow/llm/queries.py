"""Corpus jobs over a data folder: each reads its table, applies one operator and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import chat, collocations, decontaminate, embeddings, packing, quality, secrets, sentencepiece, simhash, token_files, urls
from clickflow.session import run_dir
from clickflow.tables import load


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as ranked token ids and read them back: place, length and checksum per document."""
    folder = run_dir(spark, "token_files")
    token_files.write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    tokens = token_files.read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(tokens, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "shard")


def simhash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=4, radius=4)


def embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings with equal labels, at a cosine of 0.93 or more."""
    return embeddings.near_duplicates(load(spark, data_dir, "embeddings"), cosine=0.93)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of those that aren't held out."""
    return quality.score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the pattern spans, and all spans as text."""
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "CAST(size(filter(secrets, s -> s.kind = '{0}')) AS BIGINT) AS n_{0}"
    return secrets.scan_secrets(load(spark, data_dir, "documents")).selectExpr(
        "doc_id", *[count.format(k) for k in ("assign", "access", "hex")],
        f"sha2({listed.format('''filter(secrets, s -> s.kind != 'novel')''')}, 256) AS base_sha256", f"{listed.format('secrets')} AS spans")


def chat_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants, with the spans to learn."""
    return chat.rotate_perspectives(load(spark, data_dir, "conversations"))


#: Sites to take or leave; the longest that fits a URL decides.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def urls_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages by site rules, and by words in host names where no site rule fits."""
    return urls.judge_urls(load(spark, data_dir, "pages"), [*(urls.site_rule(*r) for r in SITE_RULES), *urls.WORD_RULES])


def sentencepiece_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, and the texts that the ids decode to."""
    tokens = sentencepiece.encode(load(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), decode_too=True)
    return tokens.withColumn("n_tokens", F.size("ids"))


def decontaminate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return decontaminate.find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: place and checksum of every piece."""
    pieces = packing.pack(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, counted over all documents."""
    return collocations.collocations(load(spark, data_dir, "documents"))
