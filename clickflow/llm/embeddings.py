"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one and put into coarse inverted lists by their nearest
centroid. What remains after the centroid is taken off (the residual) is coded by the nearest
codeword of each subspace. A query visits all lists that can hold a neighbour and takes approximate distances
to what the codes stand for. The coding error of a vector bounds how
far such a distance can be off, so no neighbour is lost; exact cosines in double
precision decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.blocks import whole_groups
from clickflow.llm.components import connected_components
from clickflow.llm.simhash import merge
from clickflow.session import ensure_checkpoint_dir

Batches = Iterator[pa.RecordBatch]


def _means(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` groups of rows (k-means from evenly spaced rows)."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = (rows @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        n = np.bincount(nearest, minlength=len(centres))
        for d in range(rows.shape[1]):
            centres[n > 0, d] = np.bincount(nearest, rows[:, d], len(centres))[n > 0] / n[n > 0]
    return centres


@dataclass
class Index:
    """Coarse centroids, and the codewords of each subspace of the residuals."""

    centroids: np.ndarray
    codewords: np.ndarray  # subspace, code, dimension within the subspace

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Index:
        centroids = _means(sample, lists)
        rest = sample - centroids[cls(centroids, centroids).nearest(sample)]
        width = -(-sample.shape[1] // subspaces)
        rest = np.pad(rest, ((0, 0), (0, width * subspaces - sample.shape[1])))
        words = [_means(part, codes) for part in np.split(rest, subspaces, axis=1)]
        return cls(centroids, np.stack([np.pad(w, ((0, codes - len(w)), (0, 0)), mode="edge") for w in words]))

    def nearest(self, rows: np.ndarray) -> np.ndarray:
        """The list of each row."""
        return ((self.centroids**2).sum(1) - 2 * rows @ self.centroids.T).argmin(1)

    def lists_within(self, rows: np.ndarray, reach: float) -> np.ndarray:
        """For each row, which lists can hold a row at most ``reach`` away (row, list).

        Such a row lies on the other side of the plane between both centroids, so the plane is no farther away.
        """
        norms = (self.centroids**2).sum(1)
        far = norms - 2 * rows @ self.centroids.T
        own = far.argmin(1)
        between = np.sqrt(np.maximum(norms + norms[own, None] - 2 * self.centroids[own] @ self.centroids.T, 0))
        within = far - far[np.arange(len(rows)), own][:, None] <= 2 * reach * between + 1e-6
        within[np.arange(len(rows)), own] = True
        return within

    def decoded(self, rows: np.ndarray, coarse: np.ndarray) -> np.ndarray:
        """What the codes of the rows stand for: centroid plus the nearest codeword of each subspace."""
        rest = rows - self.centroids[coarse]
        width = self.codewords.shape[2]
        for m, words in enumerate(self.codewords):
            part = rest[:, m * width : (m + 1) * width]
            words = words[:, : part.shape[1]]
            part[:] = words[((words**2).sum(1) - 2 * part @ words.T).argmin(1)]
        return rest + self.centroids[coarse]


def links_between(index: Index, queries: np.ndarray, members: np.ndarray, cosine: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, member) whose exact cosine is at least ``cosine``, a bounded number at a time.

    With ``same``, both are the same rows, and each pair comes once.
    """
    reach = np.sqrt(2 - 2 * cosine) + 1e-3  # approximate distances are in single precision
    coarse = np.concatenate([index.nearest(members[at : at + 4096]) for at in range(0, len(members), 4096)])
    lists = []
    for c in np.unique(coarse):
        held = np.flatnonzero(coarse == c)
        for at in range(0, len(held), 2048):
            part = held[at : at + 2048]
            about = index.decoded(members[part], coarse[part])
            error = np.sqrt(((members[part] - about) ** 2).sum(1))
            # Squared distance to a query of length one, less what is allowed: below zero for a possible link.
            lists.append((c, part, about.T.astype(np.float32) * 2, (1 + (about**2).sum(1) - (reach + error) ** 2).astype(np.float32)))
    for start in range(0, len(queries), 2048):
        chunk = queries[start : start + 2048]
        within, short = index.lists_within(chunk, reach), chunk.astype(np.float32)
        for c, part, about, over in lists:
            asks = np.flatnonzero(within[:, c])
            if not len(asks) or same and part[-1] <= start:
                continue
            q, m = np.nonzero(short[asks] @ about >= over)
            x, y = asks[q] + start, part[m]
            if same:
                x, y = x[x < y], y[x < y]
            for at in range(0, len(x), 50_000):
                i, j = x[at : at + 50_000], y[at : at + 50_000]
                near = np.einsum("ij,ij->i", queries[i], members[j]) >= cosine
                if near.any():
                    yield i[near], j[near]


def _unit(column: pa.Array, dim: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(batches: Batches) -> Batches:
    """Vectors as bytes of their single-precision parts."""
    for batch in batches:
        vectors = [v.values.to_numpy(zero_copy_only=False).tobytes() for v in batch.column("vector")]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("label", "node", "copies")], pa.array(vectors, pa.binary())],
                                         ["label", "node", "copies", "packed"])


def in_pairs_of_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Deal the rows (label, node, ...) of each label into blocks, and give every pair of blocks (low, high) its rows.

    Two rows of a label meet in the pair of their blocks; ``block`` is a row's own one. A row is repeated
    once per ``block_rows`` rows of its label only.
    """
    blocks = rows.groupBy("label").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    return (rows.join(blocks, "label").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select(*rows.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _search(index: Index, dim: int, cosine: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for cols, starts in whole_groups(batches, ["label", "low", "high"]):
            for start, end in zip(starts[:-1], starts[1:]):
                node, copies, block = (cols[c][start:end] for c in ("node", "copies", "block"))
                rows = np.frombuffer(b"".join(cols["packed"][start:end]), np.float32).reshape(-1, dim).astype(np.float64)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                low, high = cols["low"][start], cols["high"][start]
                asks, has = np.flatnonzero(block == low), np.flatnonzero(block == high)
                links, root = np.zeros(len(node), np.int64), np.arange(len(node))
                for x, y in links_between(index, rows[asks], rows[has], cosine, same=low == high):
                    x, y = asks[x], has[y]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    root = merge(root, x, y)
                told = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(v[told]) for v in (node, node[root], links)], ["a", "b", "links"])

    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, lists: int | None = None, train_rows: int = 20_000,
                    cell_rows: int = 65_536, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id within reach) and kept (it is that id).

    Only vectors with equal, non-null labels are compared. A vector that is null, zero, of
    another length than most, or holds null or non-finite parts links with nothing; neither
    does one without a label. Equal vectors are compared once and counted as often as they
    occur. An empty table gives no rows.

    The index is fitted on at most about ``train_rows`` vectors and holds every vector.
    ``lists`` grows with the square root of their number by default. Each vector searches
    every list that can hold a neighbour, so no link is lost. The vectors of a label are dealt into blocks
    of about ``cell_rows``, and each pair of blocks is searched on its own: that bounds the memory of a task, and
    a vector is sent once per block of its label, not once per list that it searches.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vector"),
                          F.col(label_col).cast("long").alias("label"))
    sound = F.expr("label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND"
                   " abs(x) < double('infinity')) AND exists(vector, x -> x != 0)")
    most = rows.where(sound).groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    alone = {"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id"), "kept": F.lit(True)}
    if most is None:
        return rows.select("vec_id", *[c.alias(k) for k, c in alone.items()])
    dim = most["dim"]
    sound = F.coalesce(sound & (F.size("vector") == dim), F.lit(False))
    distinct = (rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    n = distinct.count()
    sample = distinct.where(F.expr(f"pmod(xxhash64(label, vector), {max(1, n // train_rows)}) = 0")).select("vector").limit(2 * train_rows).toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(1).toArrow()
    index = Index.fit(_unit(sample.column("vector").combine_chunks(), dim), lists or int(min(4096, max(16, n**0.5 / 4))))

    dealt = in_pairs_of_blocks(distinct.select("label", "node", "copies", "vector").mapInArrow(_packed, "label long, node long, copies long, packed binary"), cell_rows)
    keys = ["label", "low", "high"]
    # The work grows with the pairs of rows, not with the bytes, so small partitions aren't put together.
    found = (dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
             .mapInArrow(_search(index, dim, cosine), "a long, b long, links long").checkpoint())
    classes = (distinct.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
               .join(connected_components(found), "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = (classes.join(classes.groupBy("root").agg(F.min("low").alias("component_id")), "root")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    linked = rows.where(sound).join(named, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    return linked.union(rows.where(~sound).select("vec_id", *[c.alias(k) for k, c in alone.items()]))
