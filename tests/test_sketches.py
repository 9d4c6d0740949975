"""Approximate jobs within their error bounds; PageRank against a dense power iteration."""

import numpy as np
from pyspark.sql import functions as F

from clickflow.operators import classify as M
from clickflow.operators import graph as G
from clickflow.operators import sketches as A
from clickflow.plans.web_jobs import load_hits


def test_daily_visitors_within_bounds(spark, sf001):
    hits = load_hits(spark, sf001)
    est = {r.dt: r.visitors_est for r in A.approx_daily_visitors(hits).collect()}
    exact = {r.dt: r.n for r in hits.groupBy(F.concat(F.substring("time_local", 1, 4), F.substring("time_local", 6, 2),
                                                      F.substring("time_local", 9, 2)).alias("dt"))
             .agg(F.countDistinct("guid").alias("n")).collect()}
    exact["all"] = hits.select("guid").distinct().count()
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == n) if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_top_clients_bounds(spark):
    rows = [("hot",)] * 3000 + [(f"u{i % 500}",) for i in range(20000)] + [("mid",)] * 300 + [("low",)] * 90
    hits = spark.createDataFrame(rows, "guid string").repartition(7)
    n = len(rows)
    got = {r.guid: r.hits_est for r in A.approx_top_clients(hits, counters=50).collect()}
    assert "hot" in got and "mid" in got and "low" not in got
    assert abs(got["hot"] - 3000) <= 0.001 * n + n / 51


def test_dwell_quantiles_rank_error(spark):
    vals = list(range(1000))
    df = spark.createDataFrame([("/p", v) for v in vals] + [("/small", 1)] * 10, "request string, page_staylong long")
    r = A.approx_dwell_quantiles(df).collect()
    assert len(r) == 1
    for q, v in ((0.5, r[0].p50_ms), (0.9, r[0].p90_ms), (0.99, r[0].p99_ms)):
        assert abs(v - q * 1000) <= 0.01 * 1000


def test_page_rank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    got = {r.node: r.rank for r in G.page_rank(spark.createDataFrame([(x,) for x in nodes], "node string"),
                                               spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + r[out == 0].sum() / n)
        r = nxt
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_client_features_are_computed_once_for_training_and_scoring(spark):
    made = spark.sparkContext.accumulator(0)

    def count(guid):
        made.add(1)
        return guid

    rows = spark.range(40).select(F.udf(count, "string").asNondeterministic()(F.col("id").cast("string")).alias("guid"),
                                  *[(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(M.FEATURES)])
    labels = spark.range(40).selectExpr("CAST(id AS STRING) AS guid", "id % 2 = 0 AS is_bot")
    scores, _ = M.bot_client_classifier(rows, labels)
    assert len(scores.collect()) == made.value == 40
