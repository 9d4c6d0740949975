"""Helpers for functions that Spark runs over Arrow batches: bounded text blocks and whole groups of a sorted stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece hold about ``max_bytes`` (a longer single text stays whole)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, null read as empty."""
    return ["" if t is None else t for t in batch.column(column).to_pylist()]


def byte_strings(ends: np.ndarray, data: np.ndarray) -> pa.Array:
    """A column of byte strings that stand in a row in ``data``, each up to its end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Columns and group starts of a stream sorted by ``keys``, in pieces that never cut a group.

    Each piece comes as a dict of numpy columns and the start index of every group, with
    the row count as last element. The caller keeps groups small; one group is held in memory.
    """
    held: list[pa.RecordBatch] = []

    def piece(table: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
        cols = {name: table.column(name).to_numpy() for name in table.column_names}
        return cols, np.concatenate([[0], _changes(cols, keys), [table.num_rows]]).astype(np.int64)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = {k: batch.column(k)[batch.num_rows - 1] for k in keys}
        if all(held[0].column(k)[0] == last[k] for k in keys):
            continue
        table = pa.Table.from_batches(held)
        changes = _changes({k: table.column(k).to_numpy() for k in keys}, keys)
        yield piece(table.slice(0, changes[-1]))
        held = table.slice(changes[-1]).combine_chunks().to_batches()
    if held:
        yield piece(pa.Table.from_batches(held))


def _changes(cols: dict[str, np.ndarray], keys: list[str]) -> np.ndarray:
    new = np.zeros(max(0, len(cols[keys[0]]) - 1), bool)
    for k in keys:
        new |= cols[k][1:] != cols[k][:-1]
    return np.flatnonzero(new) + 1
