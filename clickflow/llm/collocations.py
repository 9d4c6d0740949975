"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted as stripes: each prefix of words has a counter of the words that follow it. Tasks fill
stripes from their texts, and stripes are merged entry by entry, so no task ever holds all
that follows a common word. The empty prefix counts single words, so the total of a prefix is an entry of a
shorter stripe, the extensions of a phrase are those of its own stripe, and every part of a phrase is there too.

A phrase is frequent only if all its pairs of words are. So single words and pairs are counted first, and a
second pass counts only longer phrases made of frequent pairs. It knows them by a bit map of fixed size, where
chance hits cost time but change no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.blocks import text_blocks, texts_of
from clickflow.session import run_dir

STRIPE = "lang string, prefix string, stripe map<string, long>"
#: Lower-cases A-Z and turns every sign that ends a piece into a full stop.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
END = b"."
PAIR_FACTOR = 31
MAX_WORDS = 4


def _stripes(lang: str, prefixes: pa.Array, prefix: np.ndarray, words: pa.Array, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Stripes from entries sorted by prefix; prefixes and words are given by number."""
    starts = np.flatnonzero(np.diff(prefix, prepend=-1))
    stripes = pa.MapArray.from_arrays(pa.array(np.append(starts, len(prefix)), pa.int32()), words.take(pa.array(word)), pa.array(n))
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(starts)), prefixes.take(pa.array(prefix[starts])), stripes], ["lang", "prefix", "stripe"])


def _block_stripes(lang: str, texts: list[str], pair_map: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Stripes of the texts: of single words and pairs without a ``pair_map``, of longer phrases of mapped pairs with it."""
    tokens = END.join(t.encode() for t in texts).translate(FOLD).replace(END, b" . ").split()
    codes = {END: 0}
    for token in set(tokens):
        codes.setdefault(token, len(codes))
    code = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    words = pa.array([b"", *list(codes)[1:]], pa.binary()).cast(pa.string())
    joined = code[:-1] * (code[1:] > 0) > 0  # both words belong to one piece
    if pair_map is None:
        n = np.bincount(code, minlength=len(codes))
        n[0] = n[1:].sum()  # the empty word stands for all words
        yield _stripes(lang, pa.array([""]), np.zeros(len(n), np.int64), words, np.arange(len(n)), n)
        at, lengths = np.flatnonzero(joined), (2,)
    else:
        crc = np.fromiter(map(crc32, codes), np.int64, len(codes))
        bit = (crc[code[:-1]] * PAIR_FACTOR + crc[code[1:]]) % (8 * len(pair_map))
        joined &= (pair_map[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
        at, lengths = np.flatnonzero(joined), range(2, MAX_WORDS + 1)
    prefixes, prefix = words, code[at]
    for length in lengths:
        last = code[at + length - 1]
        keys, number, n = np.unique(prefix * len(codes) + last, return_inverse=True, return_counts=True)
        if not len(keys):
            return
        if pair_map is None or length > 2:
            yield _stripes(lang, prefixes, keys // len(codes), words, keys % len(codes), n)
        if length < lengths[-1]:
            prefixes = pc.binary_join_element_wise(prefixes.take(pa.array(keys // len(codes))), words.take(pa.array(keys % len(codes))), " ")
            more = (at + length < len(code)) & joined[np.minimum(at + length - 1, len(joined) - 1)]
            at, prefix = at[more], number[more]


def _count(pair_map: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 6_000_000):
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(block.column("lang").to_pylist(), texts_of(block, "text")):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                yield from _block_stripes(lang, texts, pair_map)

    return run


def _merge(stripes: DataFrame, min_count: int) -> DataFrame:
    """Entries (lang, prefix, word, n) of the merged stripes that reach ``min_count``."""
    return (stripes.select("lang", "prefix", F.explode("stripe").alias("word", "n")).groupBy("lang", "prefix", "word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _pair_map(pairs: DataFrame, bits: int) -> np.ndarray:
    """A bit map with the bits of all ``pairs`` set. It reaches the driver in pages of 4 KB, ``bits`` / 8 bytes in all."""
    bit = F.expr(f"pmod(crc32(prefix) * {PAIR_FACTOR} + crc32(word), {bits}) + 1")
    pages = pairs.groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((bits // 32_768, 4096), np.uint8)
    for page, page_bits in pages.toLocalIterator():
        out[page - 1] = np.frombuffer(page_bits, np.uint8)
    return out.ravel()


def frequent_phrases(docs: DataFrame, min_count: int, map_bits: int = 1 << 25, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Merged stripes of phrases of up to four words, as entries (lang, prefix, word, n) with n >= ``min_count``.

    The empty word after the empty prefix counts all words of the language. ``map_bits`` (a multiple of 32,768)
    sizes the bit map of frequent pairs; results do not depend on it.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    _merge(texts.mapInArrow(_count(None), STRIPE), min_count).write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    pair_map = _pair_map(short.where("prefix != ''"), map_bits)
    _merge(texts.mapInArrow(_count(pair_map), STRIPE), min_count).write.parquet(f"{folder}/long")
    return short.union(spark.read.parquet(f"{folder}/long"))


def collocations(docs: DataFrame, min_count: int = 30, subsumed_percent: int = 80, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are lower-cased (A-Z), end at blanks and tabs, and never reach across ``.,;:!?`` or a line end. A phrase
    has 2 to 4 words and occurs ``min_count`` times or more (a). Its score is the share of its two parts that it
    makes up, twice a / (l + r) in millionths, where the cut between the parts is the one with the lowest score (then the first).
    n counts all words of the language. Phrases inside a longer one that has ``subsumed_percent`` of their count or
    more are left out.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count each time, and an
    empty table gives no rows. Equal scores go by a, then by the phrase in byte order.
    """
    entries = frequent_phrases(docs, min_count, lang_col=lang_col, text_col=text_col)
    phrases = entries.where("word != ''").select("lang", F.expr("ltrim(' ', concat(prefix, ' ', word))").alias("phrase"), "n")
    longer = phrases.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = (longer.withColumn("k", F.expr("explode(sequence(1, size(words) - 1))"))
            .select("lang", "phrase", F.col("n").alias("a"), "k", F.expr(part.format("1", "k")).alias("first"),
                    F.expr(part.format("k + 1", "size(words)")).alias("rest")))
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("2000000BD * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (longer.where("size(words) > 2")
              .select("lang", "n", F.expr("explode(flatten(transform(sequence(2, size(words) - 1), m -> transform("
                                          f"sequence(1, size(words) - m + 1), i -> {part.format('i', 'm')}))))").alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer_n")))
    # A language is ranked in parts first, and only the best of each part meet in one task.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(f"longer_n IS NULL OR 100BD * longer_n < {subsumed_percent}BD * a")
            .withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
            .join(entries.where("prefix = '' AND word = ''").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
