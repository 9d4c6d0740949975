"""Token ids of many texts by way of their distinct chunks.

Most tokenizers never join characters across a space, so the ids of a text are the ids of
its space-separated chunks in a row. Words repeat, so each worker encodes a chunk once and
looks it up afterwards.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import accumulate, chain

import numpy as np


class _Numbers(dict):
    """Numbers chunks in order of first sight and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        self.fresh.append(chunk)
        return number


class ChunkEncoder:
    """Encodes texts given as lists of chunks; ``encode_new`` gives the ids of chunks not seen before.

    The table starts anew beyond ``limit`` chunks, which bounds its memory; results do not depend on it.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]], limit: int = 700_000) -> None:
        self.encode_new, self.limit = encode_new, limit
        self._reset()

    def _reset(self) -> None:
        self.numbers, self.ids, self.starts, self.sizes = _Numbers(), array("I"), array("q"), array("i")

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (uint32), and how many belong to each text."""
        if len(self.numbers) > self.limit:
            self._reset()
        chunks = np.array([len(t) for t in texts], np.int64)
        codes = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(chunks.sum()))
        if self.numbers.fresh:
            new = self.encode_new(self.numbers.fresh)
            sizes = list(map(len, new))
            self.starts.extend(accumulate(sizes[:-1], initial=len(self.ids)))
            self.sizes.extend(sizes)
            self.ids.extend(chain.from_iterable(new))
            self.numbers.fresh.clear()
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        sizes = np.frombuffer(self.sizes, np.int32)[codes]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        source = np.repeat(np.frombuffer(self.starts, np.int64)[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.frombuffer(self.ids, np.uint32)[source] if len(source) else np.zeros(0, np.uint32)
        text_ends = np.cumsum(chunks)
        return ids, ends[text_ends] - ends[text_ends - chunks]
