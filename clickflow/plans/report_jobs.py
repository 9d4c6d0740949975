"""Report jobs over the web-log tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import tables
from clickflow.functions import logline as L
from clickflow.operators import classify as M
from clickflow.operators import fragments as K
from clickflow.operators import orders as O
from clickflow.operators import quality as Q
from clickflow.operators import sessions as S
from clickflow.operators import timekeys as D
from clickflow.operators import traffic as T
from clickflow.operators import visitors as V
from clickflow.operators import weblog as W
from clickflow.plans.web_jobs import load_excluded, load_hits, load_lines, with_dt
from clickflow.session import run_dir, use_utc
from clickflow.sources.daily_parquet import read_daily_table, write_daily_partition


def _views_and_visits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stitched = K.stitched_hits(load_hits(spark, data_dir), inclusive=True)
    return K.as_pageviews(stitched), S.visits_from_stitched(stitched)


def normalize_log_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return D.normalize_log_time(tables.load(spark, data_dir, "proxy_hits")).select("hit_id", "time_local", "log_time")


def add_time_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.add_time_keys(load_hits(spark, data_dir)).select(
        "guid", "time_local", "date", "day_key", "minute_key", "month", "hour", "clf")


def add_epoch_millis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.add_epoch_millis(load_hits(spark, data_dir)).select("guid", "time_local", "epoch_ms", "day_start_ms")


#: A day that the sample tables cover.
SAMPLE_DAY = dt.date(2026, 3, 4)


def select_run_day_job(spark: SparkSession, data_dir: str, as_of: dt.date | None = SAMPLE_DAY, offset_days: int = 0,
                       table: str | None = None) -> DataFrame:
    """Hits of one relative day: ``as_of`` (None is the current UTC date) plus ``offset_days``.

    Reads the day-partitioned hit table at ``table``; without one, writes it from the raw lines first.
    """
    hits = with_dt(load_hits(spark, data_dir))
    if table is None:
        table = run_dir(spark, "select_run_day")
        write_daily_partition(hits, table)
    return D.select_run_day(read_daily_table(spark, table, hits.schema), as_of, offset_days)


def hourly_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_traffic(load_hits(spark, data_dir))


def late_arrivals_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.late_arrivals_by_day(load_lines(spark, data_dir))


def rejected_lines_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per day tag and reason; the rejected lines are also written to a quarantine folder."""
    out = run_dir(spark, "rejected_lines")
    rejected = Q.rejected_lines(load_lines(spark, data_dir))
    rejected = rejected.select("source_file", "line_no", "received_at", "value", "event_time", "reject_reason")
    rejected.write.mode("overwrite").partitionBy("reject_reason").parquet(out)
    # With its schema given, a log without any rejected line gives an empty report.
    return Q.rejected_lines_report(spark.read.schema(rejected.schema).parquet(out))


def duplicate_lines_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_lines_report(load_lines(spark, data_dir))


def status_code_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.status_code_daily(W.flag_validity(W.parse_access_log(load_lines(spark, data_dir))))


def excluded_page_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = W.drop_invalid(W.flag_validity(W.parse_access_log(load_lines(spark, data_dir))))
    return Q.excluded_page_hits(valid, load_excluded(spark, data_dir))


def hot_user_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.hot_user_report(_views_and_visits(spark, data_dir)[1])


def session_rule_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.session_rule_comparison(load_hits(spark, data_dir))


def proxy_hits_by_utc_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Q.proxy_hits_by_utc_hour(tables.load(spark, data_dir, "proxy_hits"))


def _stitched(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.stitched_hits(load_hits(spark, data_dir), inclusive=True)


def daily_traffic_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_traffic_summary_from_stitched(_stitched(spark, data_dir))


def top_pages_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    # Page views are the clean hits one to one, and counting them needs no sessions.
    return T.top_pages_per_day(load_hits(spark, data_dir))


def entry_exit_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.entry_exit_pages_from_stitched(_stitched(spark, data_dir))


def bounce_rate_by_entry_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bounce_rate_by_entry_page(_views_and_visits(spark, data_dir)[1])


def page_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.page_transitions(K.stitched_hits(load_hits(spark, data_dir), inclusive=True))


def visit_length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.visit_length_histogram(_views_and_visits(spark, data_dir)[1])


def referrer_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.referrer_sources(_views_and_visits(spark, data_dir)[1])


def new_vs_returning_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.new_vs_returning_visitors(load_hits(spark, data_dir))


def visitor_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.visitor_daily_activity_from_stitched(_stitched(spark, data_dir))


def sample_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sample_visits(S.click_pageviews(load_hits(spark, data_dir))).select(
        "session", "visit_step", "guid", "time_local", "request", "page_staylong")


def restate_late_days_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None,
                          out: str | None = None) -> DataFrame:
    """Days with clean lines received after ``cutoff``, with their late and total hits; rebuilds what they affect.

    ``cutoff`` defaults to the latest hit time of the data. The three daily tables under ``out``
    (a new folder by default) are first built from the lines received by the cutoff. Then the hits
    of the listed days are replaced. A late hit may also join or move sessions that reach into
    neighbouring days, so page views and visits are replaced on every day that a session
    of a listed day touches, each day from all of its sessions. All other days stay as they are.
    """
    lines, excluded = load_lines(spark, data_dir), load_excluded(spark, data_dir)
    clean = W.clean_lines(lines, excluded)
    if cutoff is None:
        cutoff = clean.agg(F.max(L.hit_timestamp(F.col("time_local")))).first()[0]
    report = Q.restate_late_days(clean, cutoff)
    out = out or run_dir(spark, "restate_late_days")

    def tables_of(hits: DataFrame, name: str) -> dict[str, DataFrame]:
        """The three tables; page views are stored once, as several results are made from them."""
        staged = f"{run_dir(spark, 'restate_views')}/{name}"
        S.click_pageviews(hits).write.parquet(staged)
        views = spark.read.parquet(staged)
        return {"weblog_origin": with_dt(hits), "click_pageviews": with_dt(views),
                "click_stream_visit": with_dt(S.click_stream_visit(views), "inTime")}

    for name, table in tables_of(clean.filter(F.col("received_at") <= F.lit(cutoff).cast("timestamp")).select(*W.HIT_COLUMNS), "on_time").items():
        write_daily_partition(table, f"{out}/{name}")
    late = [r.dt for r in report.select("dt").collect()]
    if late:
        whole = tables_of(clean.select(*W.HIT_COLUMNS), "whole")
        views = whole["click_pageviews"]
        days = views.groupBy("session").agg(F.collect_set("dt").alias("days")).filter(F.arrays_overlap("days", F.lit(late)))
        touched = [r.dt for r in days.select(F.explode("days").alias("dt")).distinct().collect()]
        for name, table in whole.items():
            days = late if name == "weblog_origin" else sorted({*late, *touched})
            write_daily_partition(table.filter(F.col("dt").isin(days)), f"{out}/{name}", days)
    return report


def checkout_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.checkout_funnel(S.click_pageviews(load_hits(spark, data_dir)))


def search_terms_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.search_terms_report(_stitched(spark, data_dir))


def session_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.session_length_quantiles(_views_and_visits(spark, data_dir)[1])


def retention_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.retention_cohorts(load_hits(spark, data_dir))


def order_attribution_job(spark: SparkSession, data_dir: str, own_host: str = "shop.example.com") -> DataFrame:
    # Page views are the clean hits one to one, and the source of an order needs no sessions.
    return O.order_attribution(load_hits(spark, data_dir).withColumnRenamed("http_referer", "htp_referer"), own_host)


def bot_client_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.traffic_features(W.parse_access_log(load_lines(spark, data_dir), compat_user_agent=False))
