"""Traffic reports over cleaned hits, page views and visits.

All are aggregations with partial (map-side) combining; windows only run over already
aggregated tables (one row per day and page, or per client and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L

VISIT_BINS = [(1, 1, "1"), (2, 2, "2"), (3, 3, "3"), (4, 4, "4"), (5, 9, "5-9"), (10, 19, "10-19"),
              (20, 49, "20-49"), (50, 99, "50-99")]


def hourly_traffic(hits: DataFrame) -> DataFrame:
    """Per UTC hour 'yyyyMMddHH': hits, distinct clients, distinct addresses and bytes sent."""
    hour_key = F.concat(L.day_key(F.col("time_local")), F.substring("time_local", 12, 2))
    return (hits.groupBy(hour_key.alias("hour_key"))
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("guid").alias("visitors"),
                 F.countDistinct("remote_addr").alias("addresses"),
                 F.coalesce(F.sum(L.digits_value(F.col("body_bytes_sent"))), F.lit(0)).cast("bigint").alias("bytes")))


def daily_traffic_summary(pageviews: DataFrame, visits: DataFrame) -> DataFrame:
    """Per day: page views, visitors, dwell time (by page-view day), visits, bounces and pages per visit
    (by visit start day)."""
    views = (pageviews.groupBy(L.day_key(F.col("time_local")).alias("dt"))
             .agg(F.count(F.lit(1)).alias("page_views"), F.countDistinct("guid").alias("visitors"),
                  F.sum("page_staylong").alias("dwell_ms")))
    starts = (visits.groupBy(L.day_key(F.col("inTime")).alias("dt"))
              .agg(F.count(F.lit(1)).alias("visits"),
                   F.sum(F.when(F.col("pageVisits") == 1, 1).otherwise(0)).cast("bigint").alias("bounces"),
                   F.avg("pageVisits").alias("pages_per_visit")))
    joined = views.join(starts, on="dt", how="full_outer")
    return joined.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("page_views", "visitors", "dwell_ms", "visits", "bounces")],
                         "pages_per_visit")


def top_pages_per_day(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed requests per day; ties by request in byte order.

    The rank filter lets Spark keep a partial top-k per task before the shuffle.
    """
    counts = (pageviews.groupBy(L.day_key(F.col("time_local")).alias("dt"), "request")
              .agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("dt").orderBy(F.col("views").desc(), F.col("request").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("dt", F.col("rank").cast("int"), "request", "views"))


def entry_exit_pages(pageviews: DataFrame, visits: DataFrame) -> DataFrame:
    """Per viewed request: page views, visits entering there and visits leaving there."""
    views = pageviews.groupBy("request").agg(F.count(F.lit(1)).alias("views"))
    entries = visits.groupBy(F.col("inPage").alias("request")).agg(F.count(F.lit(1)).alias("entries"))
    exits = visits.groupBy(F.col("outPage").alias("request")).agg(F.count(F.lit(1)).alias("exits"))
    out = views.join(entries, "request", "left").join(exits, "request", "left")
    return out.select("request", "views", F.coalesce("entries", F.lit(0)).alias("entries"),
                      F.coalesce("exits", F.lit(0)).alias("exits"))


def bounce_rate_by_entry_page(visits: DataFrame) -> DataFrame:
    """Per entry page: visits, one-page visits (bounces) and their share."""
    return (visits.groupBy("inPage")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.sum(F.when(F.col("pageVisits") == 1, 1).otherwise(0)).cast("bigint").alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("visits")))


def page_transitions(stitched: DataFrame) -> DataFrame:
    """Moves from one page view to the next of the same session, with the mean gap between them.

    Takes stitched hits (which carry ``next_request``), so no self join is needed.
    """
    moves = stitched.filter(F.col("next_request").isNotNull())
    return (moves.groupBy(F.col("request").alias("from_request"), F.col("next_request").alias("to_request"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.avg("page_staylong").alias("mean_gap_ms")))


def visit_length_histogram(visits: DataFrame) -> DataFrame:
    """Visits per page-count bin, with their mean duration in seconds."""
    pv = F.col("pageVisits")
    label = F.lit("100+")
    for lo, hi, name in reversed(VISIT_BINS):
        label = F.when((pv >= lo) & (pv <= hi), F.lit(name)).otherwise(label)
    duration = (L.hit_epoch_ms(F.col("outTime")) - L.hit_epoch_ms(F.col("inTime"))) / 1000.0
    return (visits.groupBy(label.alias("bin"))
            .agg(F.count(F.lit(1)).alias("visits"), F.avg(duration).alias("mean_duration_s")))


def referrer_source(referal) -> "F.Column":
    """Referring site of a referer field: 'direct', a lower-case host, or 'other'."""
    r = F.regexp_replace(referal, '"', "")
    host = F.lower(F.regexp_extract(r, r"://([^/?]*)", 1))
    return (F.when(r.isNull() | (r == "-") | (r == ""), F.lit("direct"))
            .when(F.instr(r, "://") > 0, host).otherwise(F.lit("other")))


def referrer_sources(visits: DataFrame) -> DataFrame:
    """Visits and mean pages per visit by referring site of the first hit."""
    return (visits.groupBy(referrer_source(F.col("referal")).alias("source"))
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("pageVisits").alias("mean_pages")))


def new_vs_returning_visitors(hits: DataFrame) -> DataFrame:
    """Per day: visitors, those first seen that day and those seen on an earlier day."""
    days = hits.select("guid", L.day_key(F.col("time_local")).alias("dt")).distinct()
    # At most one row per client and day, so the per-client window stays small.
    marked = days.withColumn("first_dt", F.min("dt").over(Window.partitionBy("guid")))
    return (marked.groupBy("dt")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.sum(F.when(F.col("dt") == F.col("first_dt"), 1).otherwise(0)).cast("bigint").alias("new_visitors"))
            .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors")))


def visitor_daily_activity(pageviews: DataFrame, visits: DataFrame) -> DataFrame:
    """Per client and day: page views, distinct pages, dwell time and visits started."""
    act = (pageviews.groupBy("guid", L.day_key(F.col("time_local")).alias("dt"))
           .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("request").alias("pages"),
                F.sum("page_staylong").alias("dwell_ms")))
    started = (visits.groupBy("guid", L.day_key(F.col("inTime")).alias("dt"))
               .agg(F.count(F.lit(1)).alias("visits")))
    return (act.join(started, ["guid", "dt"], "left")
            .select("guid", "dt", "hits", "pages", "dwell_ms", F.coalesce("visits", F.lit(0)).alias("visits")))


def sample_visits(pageviews: DataFrame, percent: int = 1) -> DataFrame:
    """Every page view of the sessions whose id's last four hex digits, modulo 100, are below ``percent``.

    A filter on the session id alone: repeatable, and a session is never split.
    """
    bucket = F.pmod(F.conv(F.substring(F.col("session"), -4, 4), 16, 10).cast("int"), F.lit(100))
    return pageviews.filter(bucket < percent)


# Request prefixes of the shop's funnel stages, matched exactly (case-sensitive).
FUNNEL_STAGES = [("product_visits", "/goods/"), ("cart_visits", "/cart"), ("order_visits", "/order/")]


def checkout_funnel(pageviews: DataFrame, stages: list[tuple[str, str]] = FUNNEL_STAGES) -> DataFrame:
    """Per day of visit start: visits, and visits that reached each funnel stage (a request with
    the stage's prefix anywhere in the visit).

    Per-session flags are boolean maxima, combined map-side, so a very long session is
    reduced before the shuffle.
    """
    flags = [F.max(F.col("request").startswith(prefix).cast("int")).alias(name) for name, prefix in stages]
    per_visit = pageviews.groupBy("session").agg(F.min("time_local").alias("inTime"), *flags)
    return (per_visit.groupBy(L.day_key(F.col("inTime")).alias("dt"))
            .agg(F.count(F.lit(1)).alias("visits"), *[F.sum(name).cast("bigint").alias(name) for name, _ in stages]))


def _tagged(stitched: DataFrame, extra: list[str]) -> DataFrame:
    """Each stitched hit as a 'view' row, plus 'entry'/'exit' rows for its session's first and last
    hit, so page-view and visit measures come from one pass and one aggregation."""
    base = [F.col(c) for c in extra]

    def tag(kind: str):
        return F.struct(F.lit(kind).alias("kind"), *base, F.col("time_local").alias("t"),
                        F.col("session_start").alias("start"), F.col("visit_step").alias("step"),
                        F.col("page_staylong").alias("stay"))

    tags = F.when(F.col("is_new") & F.col("is_last"), F.array(tag("view"), tag("entry"), tag("exit"))) \
        .when(F.col("is_new"), F.array(tag("view"), tag("entry"))) \
        .when(F.col("is_last"), F.array(tag("view"), tag("exit"))) \
        .otherwise(F.array(tag("view")))
    return stitched.select(F.explode(tags).alias("r")).select("r.*")


def daily_traffic_summary_from_stitched(stitched: DataFrame) -> DataFrame:
    """:func:`daily_traffic_summary` in one pass over stitched hits (visits keyed by their start day)."""
    r = _tagged(stitched, ["guid"])
    view, exit_ = F.col("kind") == "view", F.col("kind") == "exit"
    dt = F.when(view, L.day_key(F.col("t"))).otherwise(L.day_key(F.col("start")))
    agg = (r.filter(view | exit_).groupBy(dt.alias("dt"))
           .agg(F.sum(view.cast("int")).cast("bigint").alias("page_views"),
                F.countDistinct(F.when(view, F.col("guid"))).alias("visitors"),
                F.coalesce(F.sum(F.when(view, F.col("stay"))), F.lit(0)).cast("bigint").alias("dwell_ms"),
                F.sum(exit_.cast("int")).cast("bigint").alias("visits"),
                F.sum((exit_ & (F.col("step") == 1)).cast("int")).cast("bigint").alias("bounces"),
                F.avg(F.when(exit_, F.col("step"))).alias("pages_per_visit")))
    return agg.select("dt", "page_views", "visitors", "dwell_ms", "visits", "bounces", "pages_per_visit")


def entry_exit_pages_from_stitched(stitched: DataFrame) -> DataFrame:
    """:func:`entry_exit_pages` in one pass over stitched hits."""
    r = _tagged(stitched, ["request"])
    agg = (r.groupBy("request")
           .agg(F.sum((F.col("kind") == "view").cast("int")).cast("bigint").alias("views"),
                F.sum((F.col("kind") == "entry").cast("int")).cast("bigint").alias("entries"),
                F.sum((F.col("kind") == "exit").cast("int")).cast("bigint").alias("exits")))
    return agg.filter(F.col("views") > 0)


def visitor_daily_activity_from_stitched(stitched: DataFrame) -> DataFrame:
    """:func:`visitor_daily_activity` in one pass over stitched hits (visits by start day)."""
    r = _tagged(stitched, ["guid", "request"])
    view, entry = F.col("kind") == "view", F.col("kind") == "entry"
    dt = F.when(view, L.day_key(F.col("t"))).otherwise(L.day_key(F.col("start")))
    agg = (r.filter(view | entry).groupBy("guid", dt.alias("dt"))
           .agg(F.sum(view.cast("int")).cast("bigint").alias("hits"),
                F.countDistinct(F.when(view, F.col("request"))).alias("pages"),
                F.sum(F.when(view, F.col("stay"))).cast("bigint").alias("dwell_ms"),
                F.sum(entry.cast("int")).cast("bigint").alias("visits")))
    return agg.filter(F.col("hits") > 0).select("guid", "dt", "hits", "pages", "dwell_ms", "visits")
