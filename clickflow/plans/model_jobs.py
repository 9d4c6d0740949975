"""Jobs with approximate, iterative or learned results over the web-log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import tables
from clickflow.operators import classify as M
from clickflow.operators import fragments as K
from clickflow.operators import graph as G
from clickflow.operators import sessions as S
from clickflow.operators import sketches as A
from clickflow.operators import traffic as T
from clickflow.operators import weblog as W
from clickflow.plans.web_jobs import load_hits, load_lines


def approx_daily_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_daily_visitors(load_hits(spark, data_dir))


def approx_dwell_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_dwell_quantiles(S.click_pageviews(load_hits(spark, data_dir)))


def approx_top_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_top_clients(load_hits(spark, data_dir))


def page_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages over within-visit transitions (inclusive sessions), self moves left out."""
    stitched = K.stitched_hits(load_hits(spark, data_dir), inclusive=True)
    nodes = stitched.select(F.col("request").alias("node")).distinct()
    moves = T.page_transitions(stitched).filter(F.col("from_request") != F.col("to_request"))
    edges = moves.select(F.col("from_request").alias("src"), F.col("to_request").alias("dst"),
                         F.col("transitions").cast("double").alias("w"))
    return G.page_rank(nodes, edges).select(F.col("node").alias("request"), "rank")


def bot_client_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_lines(spark, data_dir)
    hits = W.weblog_origin(lines, tables.load(spark, data_dir, "excluded_paths"))
    features = M.client_features(K.stitched_hits(hits, inclusive=True), W.parse_access_log(lines))
    labels = M.best_labels(tables.load(spark, data_dir, "visitor_flags"), tables.load(spark, data_dir, "confirmed_flags"))
    scores, _ = M.bot_client_classifier(features, labels)
    return scores
