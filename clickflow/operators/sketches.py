"""Approximate counts with bounded error: distinct visitors, dwell quantiles and heavy clients."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.session import ensure_checkpoint_dir

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_COUNTERS = 2_000


def approx_daily_visitors(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day and for the whole input ('all'): exact hits and an HLL estimate of distinct guids.

    One mergeable sketch per day; the whole-input estimate unions the day sketches, so the
    hits are read once. With lg_k 14 the relative standard error is about 0.8%, and small
    counts are kept exactly (the sketch lists its coupons until it fills).
    """
    days = (hits.groupBy(L.day_key(F.col("time_local")).alias("dt"))
            .agg(F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("guid", lg_k).alias("sketch")))
    ensure_checkpoint_dir(hits.sparkSession)
    # One small row per day; stored once so the whole-input union does not rescan the hits.
    days = days.checkpoint()
    whole = days.agg(F.lit("all").alias("dt"), F.sum("hits").cast("bigint").alias("hits"),
                     F.hll_union_agg("sketch").alias("sketch"))
    out = days.unionByName(whole)
    return out.select("dt", "hits", F.hll_sketch_estimate("sketch").cast("bigint").alias("visitors_est"))


def approx_dwell_quantiles(pageviews: DataFrame, min_views: int = 100,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile dwell time per page with at least ``min_views`` views.

    ``percentile_approx`` keeps a mergeable summary per page (rank error about 1/accuracy),
    and every returned value is one of the page's dwell times.
    """
    q = F.percentile_approx("page_staylong", [0.5, 0.9, 0.99], accuracy)
    agg = (pageviews.groupBy("request").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
           .filter(F.col("views") >= min_views))
    return agg.select("request", "views", F.col("q")[0].cast("bigint").alias("p50_ms"),
                      F.col("q")[1].cast("bigint").alias("p90_ms"), F.col("q")[2].cast("bigint").alias("p99_ms"))


def _heavy_hitters(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        total = 0
        for b in batches:
            total += len(b)
            vc = b["guid"].value_counts(dropna=False)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        rows = []
        if counts is not None and len(counts):
            top = counts.sort_values(ascending=False)
            # Misra-Gries reduction: subtract the (k+1)-th largest count and keep what stays positive.
            floor = top.iloc[k] if len(top) > k else 0
            kept = top.iloc[:k] - floor
            kept = kept[kept > 0]
            rows = [(g, int(c), False) for g, c in kept.items()]
        rows.append((None, int(total), True))
        yield pd.DataFrame(rows, columns=["guid", "n", "is_total"])
    return summarise


def approx_top_clients(hits: DataFrame, counters: int = HEAVY_COUNTERS, min_share: float = 0.01) -> DataFrame:
    """Clients with a large share of hits, from one pass of mergeable Misra-Gries summaries.

    Each task keeps at most ``counters`` counters for its rows; the summaries are summed per
    guid. Estimates never exceed the true count and fall short by at most n/(counters+1), so
    every guid with ``min_share`` of all rows is found and one with under half of it is not.
    """
    summaries = hits.select("guid").mapInPandas(_heavy_hitters(counters), "guid string, n long, is_total boolean")
    ensure_checkpoint_dir(hits.sparkSession)
    # At most ``counters`` rows per task: stored once for the total and the selection.
    merged = summaries.groupBy("guid", "is_total").agg(F.sum("n").cast("bigint").alias("n")).checkpoint()
    total = merged.filter("is_total").agg(F.sum("n")).first()[0] or 0
    bound = total / (counters + 1)
    cut = max(min_share * total - bound, min_share * total * 0.75)
    heavy = merged.filter(~F.col("is_total") & (F.col("n") >= F.lit(cut)) & (F.col("n") > 0))
    return heavy.select("guid", F.col("n").alias("hits_est"),
                        (F.col("n") / F.lit(float(total) if total else 1.0)).alias("share_est"))
