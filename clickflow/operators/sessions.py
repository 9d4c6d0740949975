"""Sessionisation of the cleaned hit table: gaps, sessions, steps, dwell times, visits.

A hit continues the previous hit of the same guid when their gap is at most 30 minutes
(``inclusive=True``) or below it (``inclusive=False``). Hits of one guid are ordered by
time, then by the tie-break fields, so the result does not depend on input order.

All operators here run on the bucketed fragments of :mod:`clickflow.operators.fragments`:
no window ever spans all hits of one guid, so a client sending a third of the traffic is
spread over many tasks. ``bucket_s`` only changes how the work is split, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.fragments import DEFAULT_STAY_MS, SESSION_GAP_MS, STITCH_BUCKET_S, as_pageviews, stitched_hits

VISIT_COLUMNS = ["guid", "session", "remote_addr", "inTime", "outTime", "inPage", "outPage", "referal", "pageVisits"]


def hit_gaps(hits: DataFrame, bucket_s: int = STITCH_BUCKET_S) -> DataFrame:
    """Each hit with ``seq`` (1.. per guid in order) and the gaps in ms to the previous and next hit."""
    s = stitched_hits(hits, bucket_s)
    return s.select("guid", "seq", "time_local", "request", "gap_prev_ms", "gap_next_ms")


def assign_sessions(hits: DataFrame, gap_ms: int = SESSION_GAP_MS, inclusive: bool = True,
                    bucket_s: int = STITCH_BUCKET_S) -> DataFrame:
    """Each hit with its ``session`` id and ``is_new`` (first hit of its session)."""
    s = stitched_hits(hits, bucket_s, gap_ms, inclusive)
    return s.select("guid", "seq", "time_local", "request", "session", "is_new")


def visit_steps(hits: DataFrame, gap_ms: int = SESSION_GAP_MS, inclusive: bool = True,
                bucket_s: int = STITCH_BUCKET_S) -> DataFrame:
    """Each hit with its ``visit_step``, 1..n in time order inside its session."""
    s = stitched_hits(hits, bucket_s, gap_ms, inclusive)
    return s.select("session", "visit_step", "guid", "time_local", "request")


def page_stay(hits: DataFrame, default_ms: int = DEFAULT_STAY_MS, gap_ms: int = SESSION_GAP_MS,
              inclusive: bool = True, bucket_s: int = STITCH_BUCKET_S) -> DataFrame:
    """Dwell time: ms until the next hit of the same session, ``default_ms`` for the last hit."""
    s = stitched_hits(hits, bucket_s, gap_ms, inclusive, default_ms)
    return s.select("session", "visit_step", "page_staylong")


def click_pageviews(hits: DataFrame, gap_ms: int = SESSION_GAP_MS, inclusive: bool = True,
                    default_ms: int = DEFAULT_STAY_MS, bucket_s: int = STITCH_BUCKET_S) -> DataFrame:
    """The page-view table: one row per clean hit with session, step and dwell time."""
    return as_pageviews(stitched_hits(hits, bucket_s, gap_ms, inclusive, default_ms))


def visits_from_stitched(stitched: DataFrame) -> DataFrame:
    """Visits from stitched hits, using only the first and the last hit of each session.

    Equal to :func:`click_stream_visit` of the same page views, but only two rows per
    session reach the shuffle, so it never sorts or aggregates all hits.
    """
    ends = stitched.filter(F.col("is_new") | F.col("is_last"))
    first = F.max(F.when(F.col("is_new"), F.struct("guid", "remote_addr", "time_local", "request", "http_referer")))
    last = F.max(F.when(F.col("is_last"), F.struct("time_local", "request", "visit_step")))
    agg = ends.groupBy("session").agg(first.alias("f"), last.alias("l"))
    return agg.select(F.col("f.guid").alias("guid"), "session", F.col("f.remote_addr").alias("remote_addr"),
                      F.col("f.time_local").alias("inTime"), F.col("l.time_local").alias("outTime"),
                      F.col("f.request").alias("inPage"), F.col("l.request").alias("outPage"),
                      F.col("f.http_referer").alias("referal"), F.col("l.visit_step").alias("pageVisits"))


def click_stream_visit(pageviews: DataFrame) -> DataFrame:
    """One row per session: entry and exit time and page, referrer, page count.

    A single aggregation with partial (map-side) combining, so even a session holding a
    large share of all hits is reduced before the shuffle.
    """
    first = F.min_by(F.struct("guid", "remote_addr", "time_local", "request", "htp_referer"), "visit_step")
    last = F.max_by(F.struct("time_local", "request"), "visit_step")
    agg = pageviews.groupBy("session").agg(first.alias("f"), last.alias("l"),
                                           F.count(F.lit(1)).cast("int").alias("pageVisits"))
    return agg.select(F.col("f.guid").alias("guid"), "session", F.col("f.remote_addr").alias("remote_addr"),
                      F.col("f.time_local").alias("inTime"), F.col("l.time_local").alias("outTime"),
                      F.col("f.request").alias("inPage"), F.col("l.request").alias("outPage"),
                      F.col("f.htp_referer").alias("referal"), "pageVisits")
