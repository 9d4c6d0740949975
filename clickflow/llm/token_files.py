"""Tokenised corpora as compact binary columns that a training loader can read without the tokenizer.

Ids are replaced by their frequency rank (0 is the commonest id of the corpus), so most of
them fit in one byte. Ranks are written with one to four bytes each. The lengths stand
apart, two bits per rank, in control bytes; four ranks share one. A reader therefore finds
all positions by table lookup and never branches on the data.

A folder holds two tables. ``ranks`` (rank, token_id) states the ranking. ``tokens`` has one
row per document, in ascending order of its id over the file numbers ``shard``:

- ``n_tokens``: number of ids;
- ``control``: a byte per four ranks, the lowest two bits for the first, each length minus one;
- ``data``: the ranks, little-endian, shortest form; the last group is filled up with rank 0.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.blocks import byte_strings, text_blocks, texts_of
from clickflow.llm.chunks import ChunkEncoder
from clickflow.session import run_dir

#: Byte lengths of the four ranks that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")
#: A comma or full stop right after a word. The sign comes first in the pattern because the search for it is fast.
AFTER_WORD = re.compile(r"[,.](?=[ \n])(?<=[a-zß-öø-ÿ].)")


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of ``ranks`` (uint32), whose number is a multiple of four."""
    longer = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (longer.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, raw[np.arange(4) <= longer[:, None]]


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks that ``pack`` wrote."""
    used = np.arange(4) < LENGTHS[control].reshape(-1, 1)
    raw = np.zeros(used.shape, np.uint8)
    raw[used] = data
    return raw.view("<u4").ravel()


class TextEncoder:
    """Ids of whole texts, encoded by way of their distinct words.

    Where the tokenizer ignores case and sets letters apart from other characters, which a
    few probes tell, Latin texts are lower-cased and commas and full stops after words split
    off first. Then ``The``, ``the,`` and ``the`` are one word, and the model spells it out directly.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        # A special token in a text counts as such, but only as it is spelt, so texts that may hold one keep their case.
        self.marks = {token.content[:2] for token in self.tokenizer.get_added_tokens_decoder().values()}
        letters = "".join(c for c in map(chr, range(256)) if LATIN_WORD.fullmatch(c))
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda c: [(c, None)]
        self.spelling = str.maketrans({c: "".join(part for part, _ in split(c)) for c in letters})
        self.plain_ascii = all(spelt == chr(c) for c, spelt in self.spelling.items() if c < 128)
        texts = ["Probing, élan. ÜBER. naïve.", "probing , élan . über . naïve ."]
        plain = [i for word in texts[1].split() for i in (self._word(word) if LATIN_WORD.fullmatch(word) else self._whole([word])[0])]
        self.folds = self._whole(texts) == [plain, plain]
        self.words = ChunkEncoder(self._new_words)

    def _whole(self, chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() and self.plain_ascii else word.translate(self.spelling))]

    def _new_words(self, words: list[str]) -> list[list[int]]:
        latin = LATIN_WORD.fullmatch
        out = [self._word(w) if self.folds and (w.isascii() and w.isalpha() and w.islower() or latin(w)) else None for w in words]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._whole([words[i] for i in rest])):
            out[i] = ids
        return out

    def _cut(self, text: str) -> list[str]:
        if self.folds and not any(mark in text for mark in self.marks):
            try:
                text.encode("latin-1")
                text = AFTER_WORD.sub(r" \g<0>", text.lower())
            except UnicodeEncodeError:  # folding other alphabets could differ from the tokenizer's way
                pass
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many belong to each."""
        return self.words.encode([self._cut(t) for t in texts])


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so that tasks go on with the words of earlier ones."""
    return TextEncoder(path)


def _tokenise(tokenizer_path: str, end_id: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for block in text_blocks(batches, "text"):
            ids, counts = encoder.encode(texts_of(block, "text"))
            ends = np.cumsum(counts)
            if end_id is not None:
                ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), byte_strings(ends * 4, ids.astype("<u4").view(np.uint8))], ["doc_id", "ids"])

    return run


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for block in text_blocks(batches, "ids"):
        seen = np.bincount(np.frombuffer(b"".join(block.column("ids").to_pylist()), "<u4"))
        total = np.pad(total, (0, max(0, len(seen) - len(total))))
        total[: len(seen)] += seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])


def _slots(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ids go when each document is filled up to full control bytes: the place of each id, and the documents' ends."""
    ends = np.cumsum(-(-n // 4) * 4)
    return np.arange(n.sum()) + np.repeat(ends - (-(-n // 4) * 4) - (np.cumsum(n) - n), n), ends


def _pack_rows(rank_of: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "ids"):
            n = pc.binary_length(block.column("ids")).to_numpy().astype(np.int64) // 4
            place, ends = _slots(n)
            ranks = np.zeros(ends[-1], np.uint32)
            ranks[place] = rank_of[np.frombuffer(b"".join(block.column("ids").to_pylist()), "<u4")]
            control, data = pack(ranks)
            bytes_before = np.concatenate([[0], np.cumsum(LENGTHS[control].sum(1, dtype=np.int64))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row"), pa.array(n), byte_strings(ends // 4, control), byte_strings(bytes_before[ends // 4], data)],
                ["doc_id", "row", "n_tokens", "control", "data"])

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole texts and write them to ``folder`` in ascending order of ``id_col`` (null first).

    A null text counts as empty and has only the end id, if one is given. Rows with equal
    ids are all kept, side by side. An empty table gives empty files. Other columns are not written.
    """
    spark = docs.sparkSession
    staged, options = run_dir(spark, "staged_tokens"), {"compression": "zstd"}
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(_tokenise(tokenizer_path, end_id), "doc_id long, ids binary")
     .withColumn("row", F.monotonically_increasing_id()).write.options(**options).parquet(f"{staged}/ids"))
    rows = spark.read.parquet(f"{staged}/ids")
    # At most one row per entry of the vocabulary reaches the driver.
    counts = (rows.select("ids").mapInArrow(_count_ids, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token_id").toPandas())
    ranked = counts["token_id"].to_numpy(np.int64)
    rank_of = np.zeros(int(ranked.max()) + 1 if len(ranked) else 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    spark.createDataFrame(list(enumerate(ranked.tolist())), "rank long, token_id long").coalesce(1).write.parquet(f"{folder}/ranks")
    # Finding the ranges takes a pass of its own, which should not pack the rows again.
    (rows.mapInArrow(_pack_rows(rank_of), "doc_id long, row long, n_tokens long, control binary, data binary")
     .write.options(**options).parquet(f"{staged}/packed"))
    (spark.read.parquet(f"{staged}/packed").repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
     .withColumn("shard", F.spark_partition_id()).write.options(**options).parquet(f"{folder}/tokens"))
    path = spark._jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _unpack_rows(token_ids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "data", 1_000_000):
            control, data = (np.frombuffer(b"".join(block.column(c).to_pylist()), np.uint8) for c in ("control", "data"))
            n = block.column("n_tokens").to_numpy()
            ids = token_ids[unpack(control, data)[_slots(n)[0]]]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c) for c in ("doc_id", "shard", "row", "n_tokens")), byte_strings(np.cumsum(n) * 4, ids.view(np.uint8))],
                ["doc_id", "shard", "row", "n_tokens", "ids"])

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder``: doc_id, shard, row, n_tokens and ids (binary, little-endian 32-bit integers).

    Order by shard, doc_id and row to get the order of the files.
    """
    token_ids = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["token_id"].to_numpy("<u4")
    return (spark.read.parquet(f"{folder}/tokens").select("doc_id", "shard", "row", "n_tokens", "control", "data")
            .mapInArrow(_unpack_rows(token_ids), "doc_id long, shard int, row long, n_tokens long, ids binary"))


def with_starts(tokens: DataFrame, folder: str) -> DataFrame:
    """Add ``start``: the number of ids that the files hold before each document."""
    # One row per file number; each file's running sum stays within the file.
    files = tokens.sparkSession.read.parquet(f"{folder}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    before = F.sum("in_shard").over(Window.orderBy("shard")) - F.col("in_shard")
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("doc_id", "row")) - F.col("n_tokens")
    return (tokens.withColumn("inside", inside).join(files.select("shard", before.alias("before")), "shard")
            .withColumn("start", F.col("inside") + F.col("before")).drop("inside", "before"))
