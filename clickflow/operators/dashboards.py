"""Summaries for dashboards: traffic with all subtotals, rolling visitors, and unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.operators.sketches import HLL_LG_K
from clickflow.operators.traffic import referrer_source

HOUR_S, DAY_H = 3600, 24


def traffic_cube(parsed: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Hits and visitors of well-formed lines, errors included, by day, status class and referring site, with every subtotal.

    An attribute that a row sums over is null. Lines are reduced once, to one visitor sketch per combination of
    all three; subtotals merge the sketches, so a visitor with several sites counts once in them.
    """
    status = L.status_code(F.col("status"))
    lines = parsed.where((F.col("token_count") >= L.MIN_TOKENS) & status.isNotNull() & L.hit_timestamp(F.col("time_local")).isNotNull())
    finest = (lines.groupBy(L.day_key(F.col("time_local")).alias("dt"), F.floor(status / 100).cast("int").alias("status_class"),
                            referrer_source(F.col("http_referer")).alias("site"))
              .agg(F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("guid", lg_k).alias("visitors")))
    return (finest.cube("dt", "status_class", "site").agg(F.sum("hits").alias("hits"), F.hll_union_agg("visitors").alias("visitors"))
            .where("hits IS NOT NULL")  # the grand total of an empty input
            .select("dt", "status_class", "site", "hits", F.hll_sketch_estimate("visitors").alias("visitors_est")))


def daily_visitors(hits: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day its hits and a sketch of its visitors, to be stored: any span of days can be answered from these rows."""
    return (hits.groupBy(L.day_key(F.col("time_local")).alias("dt"))
            .agg(F.count(F.lit(1)).alias("hits"), F.hll_sketch_agg("guid", lg_k).alias("visitors")))


def rolling_visitors(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Hits and distinct visitors of the ``days`` days up to each date, from stored daily summaries.

    Dates without hits have a row too if their window has hits, up to the last date with hits.
    """
    day = F.to_date("dt", "yyyyMMdd")
    last = summaries.agg(F.max(day).alias("last"))
    windows = summaries.select("hits", "visitors", F.explode(F.sequence(day, F.date_add(day, days - 1))).alias("date"))
    return (windows.join(F.broadcast(last), F.col("date") <= F.col("last")).groupBy("date")
            .agg(F.sum("hits").alias("hits"), F.hll_union_agg("visitors").alias("visitors"))
            .select(F.date_format("date", "yyyyMMdd").alias("dt"), "hits", F.hll_sketch_estimate("visitors").alias("visitors_est")))


def hourly_anomalies(hits: DataFrame, days: int = 7) -> DataFrame:
    """Each hour's hits against the same hour of the ``days`` days before.

    Hours without hits count as 0, but hours before the first one with hits don't count. ``score`` is the distance from
    the mean in standard deviations, or in square roots of the mean or in hits if these are larger. Hours without
    hits have a row if their baseline has hits. All but the counting works on one row per hour.
    """
    hour = F.floor(L.hit_epoch_ms(F.col("time_local")) / (1000 * HOUR_S))
    counted = hits.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("hits"))
    shifted = counted.select(F.explode(F.sequence(F.col("hour"), F.col("hour") + days * DAY_H, F.lit(DAY_H))).alias("hour"),
                             F.col("hour").alias("of"), "hits")
    whole = Window.partitionBy()
    all_hours = (shifted.groupBy("hour").agg(F.sum(F.when(F.col("of") == F.col("hour"), F.col("hits"))).alias("n"))
                 .withColumn("first", F.min("hour").over(whole)).withColumn("last", F.max(F.when(F.col("n") > 0, F.col("hour"))).over(whole))
                 .where("hour <= last").withColumn("n", F.coalesce("n", F.lit(0))))
    # Silent hours have no row and add nothing; the frame goes by time, not by rows.
    before = Window.partitionBy(F.pmod("hour", F.lit(DAY_H))).orderBy("hour").rangeBetween(-days * DAY_H, -1)
    k, total, squares = (F.col(c) for c in ("baseline_days", "total", "squares"))
    scored = (all_hours.withColumn("baseline_days", F.least(F.lit(days), F.floor((F.col("hour") - F.col("first")) / DAY_H)).cast("int"))
              .withColumn("total", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("squares", F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)))
              .withColumn("expected", F.when(k > 0, total / k)).withColumn("spread", F.when(k > 0, F.sqrt(k * squares - total * total) / k)))
    score = (F.col("n") - F.col("expected")) / F.greatest("spread", F.sqrt("expected"), F.lit(1.0))
    return scored.select(F.date_format(F.timestamp_seconds(F.col("hour") * HOUR_S), "yyyyMMddHH").alias("hour_key"), F.col("n").alias("hits"),
                         "baseline_days", "expected", "spread", F.when(k > 0, score).alias("score"))
