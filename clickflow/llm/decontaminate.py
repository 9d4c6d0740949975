"""Benchmark items inside training documents, found by latent semantic retrieval.

Documents and items are cut into overlapping passages, weighted by TF-IDF over the words of
the benchmark (no other word can match an item). A randomised singular value decomposition,
whose sums Spark gathers over all passages, gives a latent space in which passages with related
words lie close together. Items fetch documents there by cosine; then the longest common
subsequence of words and a look for the item's answer decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.blocks import byte_strings, text_blocks, texts_of
from clickflow.session import ensure_checkpoint_dir, run_dir

#: Passages are two cells long and start at every cell.
CELL = 16
Batches = Iterator[pa.RecordBatch]


def words_of(text: str) -> list[str]:
    return text.lower().replace(",", " ").replace(".", " ").split()


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = open_ = (1 << len(a)) - 1
    for word in b:
        hit = open_ & places.get(word, 0)
        open_ = ((open_ + hit) | (open_ - hit)) & full
    return len(a) - open_.bit_count()


@dataclass
class Item:
    item_id: int
    words: list[str]
    answer: list[str]


def read_item(item_id: int, text: str, answer: str | None = None) -> Item:
    """An item with its answer: the given one, or else the last sentence of more than two words."""
    sentences = [w for w in map(words_of, text.replace("?", ".").split(".")) if len(w) > 2]
    return Item(item_id, words_of(text), words_of(answer) if answer else sentences[-1] if sentences else [])


def sum_rows(table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the ``rows`` of a table over the stretches that begin at ``starts``, none of them empty.

    All stretches take their next row at once, so that numpy adds long rows of numbers; long stretches are summed in pieces.
    """
    sizes = np.diff(starts, append=len(rows))
    if not len(sizes):
        return np.zeros((0, table.shape[1]), table.dtype)
    if sizes.max() > 16:
        pieces = -(-sizes // 16)
        first = np.cumsum(pieces) - pieces
        cuts = np.repeat(starts - 16 * first, pieces) + 16 * np.arange(pieces.sum())
        return sum_rows(sum_rows(table, rows, cuts), np.arange(len(cuts)), first)
    order = np.argsort(-sizes, kind="stable")
    at, shorter = starts[order], -sizes[order]
    sums = table[rows[at]]
    for k in range(1, -shorter[0]):
        n = np.searchsorted(shorter, -k)
        sums[:n] += table[rows[at[:n] + k]]
    out = np.empty_like(sums)
    out[order] = sums
    return out


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.diff(values, prepend=-1)) if len(values) else np.zeros(0, np.int64)


class Space:
    """Terms with their weights, and the latent directions once they are known."""

    def __init__(self, items: list[Item]) -> None:
        terms = sorted({w for i in items for w in i.words})
        # Words that only answers have get numbers too, behind the terms.
        self.number = {t: i for i, t in enumerate(terms + sorted({w for i in items for w in i.answer}.difference(terms)))}
        self.weights = np.ones(len(terms))
        self.directions = np.zeros((len(terms), 0))

    def numbers(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in a row, -1 for unknown ones, and how many belong to each text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        return np.fromiter(map(self.number.get, chain.from_iterable(texts), repeat(-1)), np.int32, int(sizes.sum())), sizes

    def cells(self, numbers: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and their cells, and the first cell of each text (one more at the end)."""
        first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-sizes // CELL)))])
        known = np.flatnonzero((numbers >= 0) & (numbers < len(self.weights)))
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, known, "right")
        return numbers[known], first[text] + (known - (ends - sizes)[text]) // CELL, first

    def passages(self, terms: np.ndarray, cell: np.ndarray, first: np.ndarray, onto: np.ndarray) -> np.ndarray:
        """The sum of ``onto`` rows for the passage that starts at each cell."""
        sums = np.zeros((first[-1] + 1, onto.shape[1]), np.float32)
        starts = _starts(cell)
        sums[cell[starts]] = sum_rows(onto, terms, starts)
        following = sums[1:].copy()
        following[first[1:] - 1] = 0  # the last cell of a text stands alone
        return sums[:-1] + following

    def weighted(self, onto: np.ndarray) -> np.ndarray:
        return (onto * self.weights[:, None]).astype(np.float32)


def _number_words(space: Space) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for block in text_blocks(batches, "text"):
            numbers, sizes = space.numbers([words_of(t) for t in texts_of(block, "text")])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("print"), byte_strings(np.cumsum(sizes) * 4, numbers.view(np.uint8))],
                                             ["doc_id", "print", "words"])

    return run


def _numbered(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of numbered texts with the numbers of all words in a row and how many belong to each text."""
    for block in text_blocks(batches, "words", 1_000_000):
        words = block.column("words")
        yield block, np.frombuffer(b"".join(words.to_pylist()), np.int32), pc.binary_length(words).to_numpy().astype(np.int64) // 4


def _count_cells(space: Space) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        total, cells = np.zeros(len(space.weights), np.int64), 0
        for _, numbers, sizes in _numbered(batches):
            terms, cell, first = space.cells(numbers, sizes)
            once = np.unique(cell * len(total) + terms)
            total += np.bincount(once % len(total), minlength=len(total))
            cells += int(first[-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.concatenate([[cells], total]))], ["term", "n"])

    return run


def _project(space: Space, start: np.ndarray) -> Callable[[Batches], Batches]:
    """Rows of A'A times ``start``, where A holds all passages."""
    onto = space.weighted(start)

    def run(batches: Batches) -> Batches:
        total = np.zeros(start.shape)
        for _, numbers, sizes in _numbered(batches):
            terms, cell, first = space.cells(numbers, sizes)
            rows = space.passages(terms, cell, first, onto)
            before = np.concatenate([np.zeros((1, rows.shape[1]), np.float32), rows[:-1]])
            before[first[:-1]] = 0
            both = rows + before  # a cell belongs to the passage that it starts and the one before
            order = np.argsort(terms.astype(np.min_scalar_type(len(total))), kind="stable")  # short numbers sort faster
            terms, cell = terms[order], cell[order]
            starts = _starts(terms)
            total[terms[starts]] += sum_rows(both, cell, starts) * space.weights[terms[starts], None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["term", *(f"d{i}" for i in range(total.shape[1]))])

    return run


def fit_space(space: Space, texts: DataFrame, dimensions: int = 96, seed: int = 11) -> None:
    """Find weights and latent directions of the items' terms over all passages of numbered ``texts`` (columns ``print`` and ``words``).

    Equal texts count once for the weights. Common terms weigh little but never nothing, so every item with words has a
    vector. Only sums of the size of the benchmark's vocabulary reach the driver.
    """
    counts = (texts.select("print", "words").distinct().select("words").mapInArrow(_count_cells(space), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    n = np.zeros(len(space.weights) + 1)
    n[counts["term"].to_numpy(int) + 1] = counts["n"]
    cells, n = max(n[0], 1), n[1:]
    space.weights = np.log(1 + cells / (1 + n))
    k = min(dimensions, len(n))
    start = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(n), k)))[0]
    names = [f"d{i}" for i in range(k)]
    sums = (texts.select("words").mapInArrow(_project(space, start), "term long, " + ", ".join(f"{c} double" for c in names))
            .groupBy("term").agg(*[F.sum(c).alias(c) for c in names]).toPandas())
    product = np.zeros((len(n), k))
    product[sums["term"].to_numpy(int)] = sums[names].to_numpy()
    # Nystroem's form of the randomised decomposition needs this one product.
    core = start.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    sound = values > 1e-9 * max(values.max(initial=0), 1e-30)
    half = product @ (vectors[:, sound] / np.sqrt(values[sound]))
    space.directions = np.linalg.svd(half, full_matrices=False)[0] if sound.any() else start


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.float32(1e-12))


class RareTerms:
    """The rarest terms of each item, which tell where enough of its words can stand together.

    An item may miss ``missing`` of its different terms. Of any ``2 * missing + 1`` terms, more than ``missing`` must then
    stand around a place. Taking the rarest leaves few places; none that has enough of the item is left out.
    """

    def __init__(self, items: list[np.ndarray], missing: np.ndarray, weights: np.ndarray) -> None:
        self.lengths, self.missing = np.array([len(i) for i in items]), missing
        rare = [(d := np.unique(i))[np.argsort(-weights[d], kind="stable")][: 2 * m + 1] for i, m in zip(items, missing.tolist())]
        self.least = np.maximum(1, np.array([len(r) for r in rare]) - missing)
        terms = np.concatenate(rare)
        order = np.argsort(terms, kind="stable")
        self.items = np.repeat(np.arange(len(items)), [len(r) for r in rare])[order]
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def places(self, numbers: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells with the items that may stand around them, in order of the cells."""
        at = np.flatnonzero((numbers >= 0) & (numbers < len(self.first) - 1))
        low = self.first[numbers[at]]
        n = self.first[numbers[at] + 1] - low
        item = self.items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        order = np.argsort(item.astype(np.min_scalar_type(len(self.lengths))), kind="stable")
        item, at = item[order], at[order]
        last = np.arange(len(at)) + self.least[item] - 1
        kept = np.flatnonzero(last < len(at))
        item, from_, item_there, to = item[kept], at[kept], item[last[kept]], at[last[kept]]
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, from_, "right")
        length = self.lengths[item]
        kept = np.flatnonzero((item == item_there) & (to < ends[text]) & (to - from_ < 2 * (length + CELL)))
        item, text, length = item[kept], text[kept], length[kept]
        from_, to = from_[kept] - (ends - sizes)[text], to[kept] - (ends - sizes)[text]
        # The cells around which the search looks at both words.
        low = np.where(to < 2 * (length + CELL), 0, (to - length - 2 * CELL) // CELL + 1)
        high = np.minimum((from_ + length) // CELL, first[text + 1] - first[text] - 1)
        n = np.maximum(high - low + 1, 0)
        cell = np.repeat(first[text] + low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.divmod(np.unique(cell * len(self.lengths) + np.repeat(item, n)), len(self.lengths))


def _search(space: Space, items: list[Item], cosine: float, shared: float, answered: float) -> Callable[[Batches], Batches]:
    numbers, sizes = space.numbers([i.words for i in items])
    terms, cell, first_wanted = space.cells(numbers, sizes)
    onto = space.weighted(space.directions)
    wanted = _unit(space.passages(terms, cell, first_wanted, onto))
    words = np.split(numbers, np.cumsum(sizes)[:-1])
    rare = RareTerms(words, np.floor((1 - shared) * sizes + 1e-9).astype(np.int64), space.weights)
    words, answers = [w.tolist() for w in words], [space.numbers([i.answer])[0].tolist() for i in items]
    distinct = [set(w) for w in words]

    def run(batches: Batches) -> Batches:
        for block, numbers, sizes in _numbered(batches):
            ids, begins = block.column("doc_id").to_pylist(), np.cumsum(sizes) - sizes
            terms, cell, first = space.cells(numbers, sizes)
            rows = _unit(space.passages(terms, cell, first, onto))
            places, likely = rare.places(numbers, sizes, first)
            best: dict[tuple[int, int], tuple[float, float, int]] = {}
            for low in range(0, len(rows), 4_000):
                near = rows[low : low + 4_000] @ wanted.T
                here = slice(*np.searchsorted(places, [low, low + 4_000]))
                docs = np.searchsorted(first, places[here], "right") - 1
                for p, n, doc in zip(places[here].tolist(), likely[here].tolist(), docs.tolist()):
                    to_item = near[p - low, first_wanted[n] : first_wanted[n + 1]]
                    if not (close := to_item >= cosine).any():
                        continue
                    length = len(words[n])
                    from_ = max(0, (p - int(first[doc])) * CELL - length)
                    start = int(begins[doc])
                    around = numbers[start + from_ : start + min(int(sizes[doc]), from_ + 2 * length + 2 * CELL)].tolist()
                    if len(distinct[n].difference(around)) > (1 - shared) * length:
                        continue  # too many words are missing for any subsequence to be long enough
                    share = common_words(words[n], around) / length
                    if share > best.get((doc, n), (0.0,))[0] and share >= shared:
                        if not answers[n] or common_words(answers[n], around) >= answered * len(answers[n]):
                            best[doc, n] = (share, float(to_item[close.argmax()]), from_)
            found = [(ids[d], items[i].item_id, *v) for (d, i), v in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 5, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32()))],
                ["doc_id", "item_id", "shared", "cosine", "near_word"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.35, shared: float = 0.7, answered: float = 0.6,
               max_items: int = 50_000, id_col: str = "doc_id", text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Rows (doc_id, item_id, shared, cosine, near_word): documents that hold a benchmark item, also a paraphrased one.

    ``shared`` is the share of the item's words that the document repeats in order, around word
    ``near_word``. An item's answer is ``answer_col`` or else its last sentence; the document must repeat
    most of it. Items without words find nothing, and neither do null and empty texts. Repeated rows are
    searched one by one; an empty table gives no rows. The benchmark is read to the driver: more than
    ``max_items`` items are refused, so search with a larger one in parts.
    """
    rows = benchmark.select("item_id", text_col, *([answer_col] if answer_col else [])).limit(max_items + 1).collect()
    if len(rows) > max_items:
        raise ValueError(f"the benchmark has more than {max_items} items; search with parts of it")
    items = [i for i in (read_item(r[0], r[1] or "", r[2] if answer_col else None) for r in rows) if i.words]
    schema = "doc_id long, item_id long, shared double, cosine double, near_word int"
    if not items:
        return docs.sparkSession.createDataFrame([], schema)
    # Texts are split once; all later passes read the numbers of their words.
    space, folder = Space(items), run_dir(docs.sparkSession, "numbered_words")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.md5(text_col)).alias("print"), F.col(text_col).alias("text"))
     .mapInArrow(_number_words(space), "doc_id long, print binary, words binary").write.option("compression", "zstd").parquet(folder))
    texts = docs.sparkSession.read.parquet(folder)
    fit_space(space, texts)
    return texts.select("doc_id", "words").mapInArrow(_search(space, items, cosine, shared, answered), schema)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (with columns doc_id and text) without those that hold a benchmark item."""
    ensure_checkpoint_dir(docs.sparkSession)
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id")).distinct().checkpoint()
    return docs.join(leaks, docs["doc_id"] == leaks["leak_id"], "left_anti")
