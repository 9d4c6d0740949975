"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each ``a`` of the pairs: the smallest of itself and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root): every node of ``edges`` with the smallest node that it can reach.

    Nodes are longs; edges with a null end and self-loops add nothing. Repeated edges and
    either direction are fine, and no edge gives no row. Each round links all larger
    neighbours of a node, then all smaller ones, to the smallest node around it; the graph
    becomes one star per component after a number of rounds that grows with the logarithm
    of its size. Groups are pre-aggregated, nothing is collected, and every round is
    checkpointed, so lost executors cost at most one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a_, b_ = F.col(a).cast("long"), F.col(b).cast("long")
    links = (edges.select(F.greatest(a_, b_).alias("a"), F.least(a_, b_).alias("b")).where(a_.isNotNull() & b_.isNotNull())
             .where("a != b").distinct().checkpoint())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = (large.join(_lowest(large), "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct(F.col("a"), F.col("low").alias("b")))).alias("e")).select("e.*"))
        links = small.where("a != b").distinct().checkpoint()
