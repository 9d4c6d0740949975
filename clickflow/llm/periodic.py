"""Stretches of text that repeat themselves: stuck generators, boilerplate tables, copy-and-paste loops.

A run is a stretch of words with a smallest period: words that many places apart are equal.
Runs come from a dictionary of basic factors, which numbers every stretch of 1, 2, 4, ... words
so that equal stretches of one text have equal numbers. Each number is put together from two of
the length below, and stretches that occur once are left out of all longer ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.blocks import text_blocks, texts_of

RUN = "struct<start: long, length: long, period: long>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _stretches(at: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """Runs (start, length, period) from places whose next equal factor of ``size`` words lies ``step`` words on.

    Neighbouring places with one step belong to one run. It reaches to the end of the last factor's successor.
    """
    order = np.argsort(at)
    at, step = at[order], step[order]
    new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(step, prepend=0) != 0))
    last = np.append(new[1:], len(at)) - 1
    return np.stack([at[new], at[last] - at[new] + size + step[new], step[new]], axis=1) if len(at) else np.zeros((0, 3), np.int64)


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), ordered by start and period.

    ``min_repeats`` is at least 3. A run of period q then holds a factor of between q and 2q
    words together with its next occurrence, which lies exactly q words on: an earlier one would
    give the run a smaller period. So each period is proposed by one factor length alone, and the
    places that propose it side by side span the whole run.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three repeats are not found this way")
    found, size, at, key = [np.zeros((0, 3), np.int64)], 1, np.arange(len(words)), words.astype(np.int64)
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = key[1:] == key[:-1]
        first, step = at[:-1][same], np.diff(at)[same]
        near = (step <= size) & (2 * step > size)
        found.append(_stretches(first[near], step[near], size))
        repeated = np.append(same, False) | np.insert(same, 0, False)
        number = np.full(len(words) + size, -1)
        number[at[repeated]] = np.insert(np.cumsum(~same), 0, 0)[repeated]
        at = np.flatnonzero(number >= 0)
        at = at[number[at + size] >= 0]
        key, size = number[at] * len(words) + number[at + size], 2 * size
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _scan(min_words: int, min_repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = [t.encode().split() for t in texts_of(block, "text")]
            ends = np.cumsum([len(t) for t in texts])
            codes = {w: i for i, w in enumerate(set(chain.from_iterable(texts)))}
            words = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts)), np.int64, ends[-1])
            # The number of its text sets a word apart from the same word elsewhere, so no factor repeats across texts.
            text_no = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
            runs = find_runs(text_no * len(codes) + words, min_words, min_repeats)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(cover) == 0
            listed: list[list[dict]] = [[] for _ in texts]
            for start, length, period in runs.tolist():
                no = int(text_no[start])
                listed[no].append({"start": start - int(ends[no]) + len(texts[no]), "length": length, "period": period})
            strongest = [max(r, key=lambda x: (Fraction(x["length"], x["period"]), -x["start"], -x["period"])) if r else None for r in listed]
            short = [b" ".join(compress(t, kept[end - len(t) : end]) if r else t).decode() for t, end, r in zip(texts, ends, listed)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(listed, pa.list_(RUN_TYPE)), pa.array(strongest, RUN_TYPE), pa.array(short, pa.string())],
                ["doc_id", "runs", "strongest", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, runs, strongest, collapsed), one per row of ``docs``, from whole texts.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` lists every run of
    ``min_words`` words and ``min_repeats`` periods or more, by start and period. ``strongest`` is
    the one with most repeats (then the first, then the shortest period), null without runs.
    ``collapsed`` is the text with one period left of each run, its words joined by single spaces.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated rows and null ids are
    returned as they come, other columns are not; an empty table gives no rows. Rows stay where they
    are, and a task holds a few megabytes of text, or a single longer one.
    """
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(_scan(min_words, min_repeats), f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and checksums of all runs and of the collapsed text."""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return periodic_runs(docs).selectExpr(
        "doc_id", "CAST(size(runs) AS BIGINT) AS n_runs", "strongest.*", "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256")
