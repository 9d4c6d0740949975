"""Training sequences of even cost, packed from documents without padding.

The time that a sequence takes grows with its tokens, and with the square of each document's
share in it, because tokens attend to their own document only. Documents are dealt out in
descending order, each to the cheapest sequence that still has room for it. What fits nowhere
in one piece fills the gaps that are left.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.llm.blocks import text_blocks, texts_of
from clickflow.llm.chunks import ChunkEncoder

#: White space and the characters after it. Byte-level tokenizers never join a character to white space behind it.
CHUNK = re.compile(r"\s*\S+|\s+")
#: Characters that are white space here but not to the tokenizers library.
SEPARATORS = re.compile("[\x1c-\x1f]")


def capacities(tokens: int, size: int) -> list[int]:
    """Lengths of sequences that ``tokens`` tokens fill exactly: full ones, and powers of two for the rest."""
    return [size] * (tokens // size) + [1 << b for b in reversed(range(size.bit_length())) if tokens % size >> b & 1]


def deal(lengths: np.ndarray, size: int, linear_cost: int) -> tuple[np.ndarray, int]:
    """Places for documents of the given lengths: rows (document, start, length, sequence, offset), and the number of sequences.

    Every token gets one place and every sequence is filled up. Parts of ``size`` tokens are sequences of their own.
    """
    whole, rest = lengths // size, (lengths % size).tolist()
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * size
    full = np.stack([doc, start, np.full(len(doc), size), np.arange(len(doc)), np.zeros(len(doc), np.int64)], axis=1)
    room = capacities(sum(rest), size)
    used, cost, places = [0] * len(room), [0] * len(room), []

    def put(doc: int, start: int, length: int, into: int) -> None:
        places.append((doc, int(lengths[doc]) - rest[doc] + start, length, len(full) + into, used[into]))
        used[into] += length
        room[into] -= length
        cost[into] += length * (linear_cost + length)

    # Sequences with room for the next document are in the heap, the others wait under the length that they have room for.
    heap: list[tuple[int, int]] = []
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for i, free in enumerate(room):
        waiting[free].append(i)
    level, split = size + 1, []
    for doc in sorted(range(len(rest)), key=rest.__getitem__, reverse=True):
        need = rest[doc]
        if not need:
            break
        while level > need:
            level -= 1
            for i in waiting[level]:
                heappush(heap, (cost[i], i))
            waiting[level] = []
        if not heap:
            split.append(doc)
            continue
        _, i = heappop(heap)
        put(doc, 0, need, i)
        if room[i] >= need:
            heappush(heap, (cost[i], i))
        else:
            waiting[room[i]].append(i)
    gaps = iter(sorted((i for i in range(len(room)) if room[i]), key=room.__getitem__, reverse=True))
    i = next(gaps, None)
    for doc in split:
        done = 0
        while done < rest[doc]:
            if not room[i]:
                i = next(gaps)
            part = min(room[i], rest[doc] - done)
            put(doc, done, part, i)
            done += part
    return np.concatenate([full, np.array(places, np.int64).reshape(-1, 5)]), len(full) + len(room)


@cache
def text_encoder(path: str) -> ChunkEncoder:
    """One encoder per worker process, so that tasks go on with the chunks of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)

    def encode(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    probe = "Two  words, one\nline - and\t an end. "
    if encode([probe])[0] != [i for ids in encode(_cut(probe)) for i in ids]:
        raise ValueError(f"{path} joins characters across white space, so it is no byte-level tokenizer without a prefix")
    return ChunkEncoder(encode)


def _cut(text: str) -> list[str]:
    return [text] if SEPARATORS.search(text) else CHUNK.findall(text)


def _pack(tokenizer_path: str, end_id: int | None, size: int, window: int, linear_cost: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(docs: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        n, tokens = np.concatenate(counts), np.concatenate(ids).astype("<u4")
        places, sequences = deal(n, size, linear_cost)
        doc, start, length, sequence, offset = places[np.lexsort((places[:, 4], places[:, 3]))].T
        source = (np.cumsum(n) - n)[doc] + start
        ends = np.cumsum(length)
        moved = tokens[np.repeat(source - ends + length, length) + np.arange(len(tokens))]
        offsets = pa.py_buffer(np.insert(ends * 4, 0, 0).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(docs).take(pa.array(doc)), *map(pa.array, (start, length, n[doc], sequence + first, offset)),
             pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets, pa.py_buffer(moved)])],
            ["doc_id", "start", "length", "doc_tokens", "sequence", "offset", "ids"]), first + sequences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first, held = text_encoder(tokenizer_path), 0, ([], [], [])
        for block in text_blocks(batches, "text"):
            ids, counts = encoder.encode([_cut(t) for t in texts_of(block, "text")])
            if end_id is not None:
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            for column, values in zip(held, (block.column("doc_id"), ids, counts)):
                column.append(values)
            if sum(map(len, held[1])) >= window:
                batch, first = packed(*held, first)
                held = ([], [], [])
                yield batch
        if held[0]:
            yield packed(*held, first)[0]

    return run


def pack(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, size: int = 2048, window: int = 4_000_000,
         linear_cost: int = 6 * 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Whole texts as token ids, packed into sequences of ``size`` tokens (a power of two) of about equal cost.

    One row per piece of a document: doc_id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset (its place in the sequence) and ids (binary, little-endian
    32-bit integers). A document longer than ``size`` is cut, and so are those that fill gaps, about one per sequence. A token costs
    ``linear_cost`` (six times the model's width), plus one for each token of its piece.

    Each task packs ``window`` tokens at a time, which bounds its memory (a longer document is held
    whole) and needs no shuffle. The tokens left over from full sequences go into shorter ones, whose lengths are
    powers of two, so nothing is padded. There are up to eleven of those per window or partition: join very small
    partitions first. The tokenizer must be byte-level BPE; its file must be readable on every executor.

    A null text counts as empty: it has only the end id, or no row if none is given. Repeated rows and
    null ids are packed like any others, and other columns are not returned; an empty table gives no rows.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the size of a sequence must be a power of two")
    columns = "doc_id long, start long, length long, doc_tokens long, sequence long, offset long, ids binary"
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_pack(tokenizer_path, end_id, size, window, linear_cost), columns)
            .withColumn("sequence_id", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("sequence")).drop("sequence"))
