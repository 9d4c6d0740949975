"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Documents with the same fingerprint are one node. Two fingerprints that differ in few bits
agree in whole blocks of bits, so rows meet under every choice of blocks that must then be
intact; no pair within the radius is missed. Rows that meet are compared in tiles: numpy
exclusive-or and bit counts over all pairs of two tiles, leaving out tile pairs whose
population counts (numbers of set bits) lie further apart than the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.blocks import text_blocks, texts_of, whole_groups
from clickflow.llm.components import connected_components
from clickflow.session import ensure_checkpoint_dir

TILE = 1024


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; zero for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, joined = xxhash.xxh64_intdigest, b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, fingerprint as a signed long) of whole texts; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            prints = np.array([fingerprint(t, shingle_words) for t in texts_of(block, "text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def linked_groups(prints: np.ndarray, radius: int, tile: int = TILE) -> np.ndarray:
    """For each fingerprint, the index of one that it reaches by links of at most ``radius`` differing bits.

    The whole of each linked group gets the same index.
    """
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order]
    label = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        for j in range(i, len(prints), tile):
            if int(ones[j]) - int(ones[min(i + tile, len(prints)) - 1]) > radius:
                break
            near = np.bitwise_count(prints[i : i + tile, None] ^ prints[None, j : j + tile]) <= radius
            x, y = np.nonzero(near)
            label = merge(label, x + i, y + j)
    out = np.empty_like(label)
    out[order] = order[label]
    return out


def merge(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after the links x-y: the smallest label within reach."""
    while True:
        a, b = label[x], label[y]
        apart = a != b
        if not apart.any():
            return label
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        label = label.copy()
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _links(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cols, starts in whole_groups(batches, ["choice", "bits", "tiles"]):
            prints = cols["fingerprint"].view(np.uint64)
            a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for g in np.flatnonzero(np.diff(starts) > 1):
                own = prints[starts[g] : starts[g + 1]]
                to = own[linked_groups(own, radius)]
                a.append(own[to != own])
                b.append(to[to != own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return run


def fingerprint_links(distinct: DataFrame, radius: int = 4, blocks: int = 6, group_rows: int = 4096) -> DataFrame:
    """Edges (a, b) that connect the distinct longs ``fingerprint`` as all pairs within ``radius`` bits do.

    ``blocks`` sets how the 64 bits are cut: with more blocks fewer rows meet by chance, and
    each row is sent more often. Where more than ``group_rows`` rows meet, they are split by
    population count and hash, and every pair of parts within the radius becomes its own group.
    """
    if not radius < blocks <= 64:
        raise ValueError("blocks must be more than radius, and at most 64")
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    fp = F.col("fingerprint")
    met = distinct.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                            for i, m in enumerate(signed)])).alias("k")).select("fingerprint", "ones", "k.*")
    # At most 65 population counts for each key.
    sizes = (met.groupBy("choice", "bits", "ones").agg(F.count("*").alias("n")).groupBy("choice", "bits")
             .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("ones", "n"))).alias("n_of")).where("total > 1"))
    part = f"ones * 1000000L + pmod(xxhash64(fingerprint), ceil(n_of[ones] / {group_rows}))"
    others = (f"flatten(transform(filter(sequence(ones - {radius}, ones + {radius}), q -> n_of[q] IS NOT NULL), q ->"
              f" transform(sequence(0L, ceil(n_of[q] / {group_rows}) - 1), u -> q * 1000000L + u)))")
    tiles = (f"IF(total <= {group_rows}, array('') , transform({others}, o -> concat(least(o, {part}), '-', greatest(o, {part}))))")
    return (met.join(sizes, ["choice", "bits"]).select("choice", "bits", F.explode(F.expr(tiles)).alias("tiles"), "fingerprint")
            .repartition("choice", "bits", "tiles").sortWithinPartitions("choice", "bits", "tiles")
            .mapInArrow(_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, blocks: int = 6, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest id it reaches by links.

    Texts are lower-cased (A-Z only) and cut into words at ASCII white space. Texts without
    words, null ones too, have fingerprint zero and link like any other. Rows with a null id
    are fingerprinted and linked but never name a component; one made of them alone has a null
    component_id. Repeated rows are all returned; an empty table gives none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius, blocks))
    classes = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    named = classes.join(classes.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each class of ``docs``: the one with the smallest doc_id. Rows without an id stay."""
    classes = near_duplicates(docs, shingle_words, radius)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    named = docs.where("doc_id IS NOT NULL")
    return named.join(kept, named["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))
