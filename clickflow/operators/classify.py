"""Scoring clients as automated or human from their traffic, trained on reviewed labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.session import ensure_checkpoint_dir

# User-agent words typical of scripts, crawlers and monitors.
AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|curl|wget|python|java/|go-http|okhttp|libwww|httpclient|scrapy|probe|monitor|headless|phantom)"

FEATURES = ["log_hits", "page_ratio", "agent_share", "no_referer_share", "error_share", "fast_gap_share",
            "median_log_gap"]
# Gaps up to this many ms between two hits of a client count as machine-fast.
FAST_GAP_MS = 5_000


def client_features(stitched: DataFrame, lines: DataFrame) -> DataFrame:
    """Per guid: volume, page variety, agent and referer shares, error rate and gap speed.

    ``stitched`` are clean hits with gaps and sessions; ``lines`` are parsed raw lines
    (any validity) used for the error rate. All per-guid aggregations combine map-side. The few values
    needed of each hit are stored once. Pages are counted on their own, as one aggregation of
    both would keep a quantile summary for every page of every client.
    """
    ensure_checkpoint_dir(stitched.sparkSession)
    gap = F.log1p(F.col("gap_prev_ms").cast("double") / 1000.0)
    stitched = stitched.select("guid", "request", "gap_prev_ms", F.col("http_user_agent").rlike(AGENT_PATTERN).alias("agent"),
                               (F.col("http_referer") == '"-"').alias("no_referer")).checkpoint()
    pages = stitched.select("guid", "request").distinct().groupBy("guid").agg(F.count("request").alias("pages"))
    hits = (stitched.groupBy("guid")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.avg(F.col("agent").cast("double")).alias("agent_share"),
                 F.avg(F.col("no_referer").cast("double")).alias("no_referer_share"),
                 F.avg((F.col("gap_prev_ms") <= FAST_GAP_MS).cast("double")).alias("fast_gap_share"),
                 F.percentile_approx(gap, 0.5, 1000).alias("median_log_gap"))
            .join(pages, "guid"))
    code = L.status_code(F.col("status"))
    raw = (lines.filter(F.col("guid").isNotNull()).groupBy("guid")
           .agg(F.count(F.lit(1)).alias("lines"), F.avg((code >= 400).cast("double")).alias("error_share")))
    f = hits.join(raw, "guid", "left")
    return f.select(
        "guid",
        F.log1p("hits").alias("log_hits"), (F.col("pages") / F.col("hits")).alias("page_ratio"), "agent_share",
        "no_referer_share", F.coalesce("error_share", F.lit(0.0)).alias("error_share"),
        F.coalesce("fast_gap_share", F.lit(0.0)).alias("fast_gap_share"),
        F.coalesce("median_log_gap", F.lit(10.0)).alias("median_log_gap"))


def traffic_features(parsed: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Per client, over all its well-formed lines, errors included: volume, variety, shares and mean gap.

    ``parsed`` has the user agent without the referer. Gaps above ``gap_ms`` separate visits and are left out.
    Lines are first counted per client and second, and gaps are taken hour by hour, then between
    hours, so no task has to order all lines of a busy client.
    """
    code, ts = L.status_code(F.col("status")), L.hit_epoch_ms(F.col("time_local"))
    lines = (parsed.select("guid", "request", "http_user_agent", ts.alias("ts"), (code >= 400).cast("int").alias("error"),
                           F.regexp_replace("http_referer", '"', "").isin("-", "").cast("int").alias("no_referer"))
             .filter("ts IS NOT NULL AND error IS NOT NULL"))
    seconds = (lines.groupBy("guid", "ts").agg(F.count(F.lit(1)).alias("hits"), F.sum("error").alias("errors"),
                                               F.sum("no_referer").alias("no_referer"))
               .withColumn("hour", F.floor(F.col("ts") / 3_600_000)))
    gap = F.col("ts") - F.lag("ts").over(Window.partitionBy("guid", "hour").orderBy("ts"))
    hours = (seconds.withColumn("gap", F.when(gap <= gap_ms, gap)).groupBy("guid", "hour")
             .agg(*[F.sum(c).alias(c) for c in ("hits", "errors", "no_referer")], F.min("ts").alias("first"), F.max("ts").alias("last"),
                  F.coalesce(F.sum("gap"), F.lit(0)).alias("waited"),
                  # Lines in the same second are no time apart.
                  (F.count("gap") + F.sum(F.col("hits") - 1)).alias("gaps")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("guid").orderBy("hour"))
    volume = (hours.withColumn("between", F.when(between <= gap_ms, between)).groupBy("guid")
              .agg(*[F.sum(c).alias(c) for c in ("hits", "errors", "no_referer")],
                   (F.sum("waited") + F.coalesce(F.sum("between"), F.lit(0))).alias("waited"),
                   (F.sum("gaps") + F.count("between")).alias("gaps")))
    kinds = F.explode(F.create_map(F.lit("page"), F.col("request"), F.lit("agent"), F.col("http_user_agent"))).alias("kind", "value")
    variety = (lines.select("guid", kinds).groupBy("guid", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("guid").agg(F.count_if(F.col("kind") == "page").alias("pages"),
                                    F.max(F.when(F.col("kind") == "agent", F.col("n"))).alias("top_agent")))
    return volume.join(variety, "guid").select(
        "guid", "hits", "pages", (F.col("top_agent") / F.col("hits")).alias("top_agent_share"),
        (F.col("no_referer") / F.col("hits")).alias("no_referer_share"), (F.col("errors") / F.col("hits")).alias("error_share"),
        F.try_divide("waited", "gaps").cast("double").alias("mean_gap_ms"))


def best_labels(reviewed: DataFrame, confirmed: DataFrame) -> DataFrame:
    """One label per client; a confirmed one replaces a reviewed one."""
    return confirmed.select("guid", "is_bot").unionByName(
        reviewed.select("guid", "is_bot").join(confirmed.select("guid"), "guid", "left_anti"))


def is_holdout(guid) -> F.Column:
    """Labelled clients kept out of training: MD5 hex of the guid ends in 0-3."""
    return F.substring(F.md5(guid), -1, 1).isin("0", "1", "2", "3")


def bot_client_classifier(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, object]:
    """Train a logistic regression on labelled non-holdout clients and score every client.

    Returns (scores with guid, bot_score, is_bot_pred; fitted pipeline model). The features are
    computed once, for training and for scoring.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    labelled = features.join(labels.select("guid", F.col("is_bot").cast("double").alias("label")), "guid")
    train = labelled.filter(~is_holdout(F.col("guid")))
    # One row per labelled client; the regression standardises features internally.
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = pipeline.fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(features).select(
        "guid", vector_to_array("probability")[1].alias("bot_score"))
    return scored.withColumn("is_bot_pred", F.col("bot_score") >= 0.5), model
