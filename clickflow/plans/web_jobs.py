"""Web-log jobs over a data folder holding ``access_lines`` and ``excluded_paths``.

Each ``*_job(spark, data_dir)`` reads the landed tables and returns its result table;
jobs that write tables keep them in a new folder under the session's shared folder
(:func:`clickflow.session.run_dir`) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import tables
from clickflow.functions import logline as L
from clickflow.operators import fragments as K
from clickflow.operators import sessions as S
from clickflow.operators import weblog as W
from clickflow.session import run_dir, use_utc
from clickflow.sources.access_log import read_access_log
from clickflow.sources.daily_parquet import read_daily_table, write_daily_partition
from clickflow.sources.text_export import export_pageviews_text, read_pageviews_text


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.spread(read_access_log(spark, tables.table_path(data_dir, "access_lines")))


def load_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "excluded_paths")


def load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned hit table computed from the raw lines of ``data_dir``."""
    return W.weblog_origin(load_lines(spark, data_dir), load_excluded(spark, data_dir))


def with_dt(hits: DataFrame, time_col: str = "time_local") -> DataFrame:
    return hits.withColumn("dt", L.day_key(F.col(time_col)))


def read_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir).select("source_file", "line_no", "received_at", "value")


def parse_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_access_log(load_lines(spark, data_dir)).select(
        "source_file", "line_no", "token_count", *W.PARSED_FIELDS)


def flag_validity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = W.flag_validity(W.parse_access_log(load_lines(spark, data_dir)))
    return flagged.select("source_file", "line_no", "valid", "reject_reason", "guid", "time_local", "request", "status")


def drop_invalid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.drop_invalid(W.flag_validity(W.parse_access_log(load_lines(spark, data_dir))))


def exclude_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = drop_invalid_job(spark, data_dir)
    return W.exclude_pages(valid, load_excluded(spark, data_dir))


def weblog_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hits written as a day-partitioned table (dt of time_local), read back."""
    out = run_dir(spark, "weblog_origin")
    hits = load_hits(spark, data_dir)
    write_daily_partition(with_dt(hits), out)
    return read_daily_table(spark, out, hits.schema).select(*W.HIT_COLUMNS)


def tag_event_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.tag_event_date(load_lines(spark, data_dir)).select("source_file", "line_no", "value", "event_time")


def hit_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hit_gaps(load_hits(spark, data_dir))


def assign_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.assign_sessions(load_hits(spark, data_dir))


def visit_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visit_steps(load_hits(spark, data_dir))


def page_stay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.page_stay(load_hits(spark, data_dir))


def click_pageviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.click_pageviews(load_hits(spark, data_dir))


def click_stream_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visits_from_stitched(K.stitched_hits(load_hits(spark, data_dir), inclusive=True))


def session_fragments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frags = K.session_fragments(load_hits(spark, data_dir))
    return frags.select("guid", "bucket", "fragment", "frag_step", "time_local", "request", "frag_stay")


def fragment_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    bounds = K.fragment_bounds(K.session_fragments(load_hits(spark, data_dir)))
    return bounds.select("guid", "bucket", "fragment", "first_time", "last_time", "hits")


def stitch_fragments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stitched = K.stitch_fragments(K.fragment_bounds(K.session_fragments(load_hits(spark, data_dir))))
    return stitched.select("guid", "bucket", "fragment", "session", "step_offset", "tail_stay")


def click_pageviews_skew_safe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.click_pageviews_skew_safe(load_hits(spark, data_dir))


def skew_safe_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.visits_from_stitched(K.stitched_hits(load_hits(spark, data_dir), inclusive=False))


def range_sort_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.range_sort_hits(load_hits(spark, data_dir)).select("guid", "time_local", "request", "part")


def export_pageviews_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views exported as text lines; returns the lines read back from the files."""
    out = run_dir(spark, "export_pageviews_text")
    # Stitched hits carry every hit field (remote_user included) next to session, step and stay.
    export_pageviews_text(K.stitched_hits(load_hits(spark, data_dir), inclusive=True), out)
    return spark.read.text(out)


def write_daily_partition_job(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Write the hit table by day, rewrite one day, and report the rows per day afterwards.

    ``day`` defaults to the earliest day of the data.
    """
    out = run_dir(spark, "write_daily_partition")
    hits = with_dt(load_hits(spark, data_dir))
    write_daily_partition(hits, out)
    table = read_daily_table(spark, out, hits.schema)
    if day is None:
        day = table.agg(F.min("dt")).first()[0]
    if day is not None:
        write_daily_partition(hits.filter(F.col("dt") == day), out, days=[day])
    return read_daily_table(spark, out, hits.schema).groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def clickstream_daily_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain job: raw lines -> hits -> page views -> visits, each written by day.

    Each table is computed from the one written before it, so the raw text is parsed once. Rerunning replaces only the days present.
    """
    out = run_dir(spark, "clickstream_daily_etl")
    hits = load_hits(spark, data_dir)
    write_daily_partition(with_dt(hits), f"{out}/weblog_origin")
    stored_hits = read_daily_table(spark, f"{out}/weblog_origin", hits.schema).drop("dt")
    pageviews = S.click_pageviews(stored_hits)
    write_daily_partition(with_dt(pageviews), f"{out}/click_pageviews")
    stored_views = read_daily_table(spark, f"{out}/click_pageviews", pageviews.schema).drop("dt")
    visits = S.click_stream_visit(stored_views)
    write_daily_partition(with_dt(visits, "inTime"), f"{out}/click_stream_visit")
    return read_daily_table(spark, f"{out}/click_stream_visit", visits.schema).select(*S.VISIT_COLUMNS, "dt")


def clickstream_skew_safe_etl_job(spark: SparkSession, data_dir: str, bucket_s: int = K.STITCH_BUCKET_S,
                                  partitions: int = 100) -> DataFrame:
    """The skew-resistant job: strict-rule page views from bucket fragments, exported as text
    in ``partitions`` range-sorted files; returns the page views read back from the text."""
    out = run_dir(spark, "clickstream_skew_safe_etl")
    views = K.stitched_hits(load_hits(spark, data_dir), bucket_s, inclusive=False)
    laid_out = K.range_sort_hits(views, partitions)
    export_pageviews_text(laid_out, out)
    return read_pageviews_text(spark, out)
