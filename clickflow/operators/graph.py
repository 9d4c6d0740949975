"""PageRank over observed page transitions, iterated with DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import ensure_checkpoint_dir

DAMPING = 0.85


def page_rank(nodes: DataFrame, edges: DataFrame, tol: float = 1e-10, max_iter: int = 1000,
              check_every: int = 10, damping: float = DAMPING) -> DataFrame:
    """Stationary probability of a random walk: with probability ``damping`` follow an out-edge
    (by weight), else jump to a uniformly chosen page; pages without out-edges jump uniformly.

    ``nodes`` has ``node``; ``edges`` has ``src``, ``dst``, ``w`` (no self loops needed).
    With uniform jumps, the ranks are proportional to the solution of
    x = (1 - d)/N + d * P^T x in which pages without out-edges simply lose their mass, so
    each iteration is one join and one aggregation with no global sum; the result is
    normalised at the end. Iterates are checkpointed every ``check_every`` steps (cutting
    lineage), where the largest change of the normalised ranks is compared with ``tol``.
    Ranks that don't settle within ``max_iter`` steps are an error.

    Iterations shuffle and compare numbers in place of the nodes' names, which may be long texts.
    """
    spark: SparkSession = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    # Both inputs are reused by every iteration; store them once, cut from their lineage.
    names = nodes.select(F.col("node").alias("name"), F.monotonically_increasing_id().alias("node")).checkpoint()
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
    nodes = names.select("node").repartition("node").checkpoint()
    edges = (edges.select("src", "dst", "w").join(names.select(F.col("name").alias("src"), F.col("node").alias("a")), "src")
             .join(names.select(F.col("name").alias("dst"), F.col("node").alias("b")), "dst")
             .select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").checkpoint())
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
             .repartition("src").checkpoint())
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint()
    prev_norm = None
    for i in range(1, max_iter + 1):
        contrib = (links.join(x, links["src"] == x["node"]).groupBy("dst")
                   .agg(F.sum(F.col("p") * F.col("x")).alias("c")))
        x = (nodes.join(contrib, nodes["node"] == contrib["dst"], "left")
             .select("node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("x")))
        if i % check_every == 0 or i == max_iter:
            x = x.checkpoint()
            total = x.agg(F.sum("x")).first()[0]
            norm = x.select("node", (F.col("x") / F.lit(total)).alias("r"))
            if prev_norm is not None:
                diff = (norm.join(prev_norm.withColumnRenamed("r", "r0"), "node")
                        .agg(F.max(F.abs(F.col("r") - F.col("r0")))).first()[0])
                if diff is not None and diff < tol:
                    prev_norm = norm
                    break
            prev_norm = norm.checkpoint()
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations")
    return prev_norm.join(names, "node").select(F.col("name").alias("node"), F.col("r").alias("rank"))
