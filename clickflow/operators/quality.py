"""Data-quality and operations reports over raw lines and cleaned hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.operators import fragments as K
from clickflow.operators import weblog as W
from clickflow.session import ensure_checkpoint_dir


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that fail a rule, with ``reject_reason`` and the ``event_time`` tag."""
    flagged = W.flag_validity(W.parse_access_log(W.tag_event_date(lines)))
    return flagged.filter(F.col("reject_reason").isNotNull())


def rejected_lines_report(rejected: DataFrame) -> DataFrame:
    """Rejected lines per event day tag and reason: line count and distinct line texts."""
    return (rejected.groupBy("event_time", "reject_reason")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("value").alias("distinct_values")))


def duplicate_lines_report(lines: DataFrame) -> DataFrame:
    """Non-empty line texts present in more than one row: copies, distinct positions, arrival span.

    ``copies`` above ``positions`` means a file was landed twice; equal means client resends.
    """
    nonempty = lines.filter(F.col("value") != "")
    return (nonempty.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("source_file", "line_no").alias("positions"),
                 F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
            .filter(F.col("copies") > 1))


def late_arrivals_by_day(lines: DataFrame) -> DataFrame:
    """Per event date: lines with a readable time, those that arrived after the day ended, worst delay (s)."""
    toks = L.tokens(F.col("value"))
    text = F.concat_ws(" ", L.token(toks, L.DATE), L.token(toks, L.CLOCK))
    timed = (lines.select("received_at", F.when(F.size(toks) >= 6, text).alias("t"))
             .withColumn("ev_ms", L.hit_epoch_ms(F.col("t"))).filter(F.col("ev_ms").isNotNull()))
    rec_us = F.unix_micros(F.col("received_at"))
    day_end_us = (F.col("ev_ms") - F.pmod(F.col("ev_ms"), F.lit(86_400_000)) + 86_400_000) * 1000
    delay_s = F.floor((rec_us - F.col("ev_ms") * 1000) / 1_000_000)
    return (timed.groupBy(F.substring("t", 1, 10).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(rec_us >= day_end_us, 1).otherwise(0)).cast("bigint").alias("late_lines"),
                 F.max(delay_s).cast("bigint").alias("max_delay_s")))


def restate_late_days(clean_lines: DataFrame, cutoff) -> DataFrame:
    """Days whose tables must be rebuilt: clean lines received after ``cutoff`` per day, and all of that day."""
    late = F.col("received_at") > F.lit(cutoff).cast("timestamp")
    return (clean_lines.groupBy(L.day_key(F.col("time_local")).alias("dt"))
            .agg(F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_hits"),
                 F.count(F.lit(1)).alias("all_hits"))
            .filter(F.col("late_hits") > 0))


def status_code_daily(flagged: DataFrame) -> DataFrame:
    """Per day and status: well-formed lines (valid or HTTP errors), excluded pages included."""
    keep = flagged.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") == "http_error"))
    date_tok = F.substring_index(F.col("time_local"), " ", 1)
    real_date = F.when(date_tok.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_timestamp(date_tok, F.lit("yyyy-MM-dd")))
    return (keep.withColumn("_d", real_date).filter(F.col("_d").isNotNull())
            .groupBy(L.day_key(date_tok).alias("dt"), L.status_code(F.col("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("lines")))


def _cut(path):
    return F.regexp_replace(F.lower(F.regexp_replace(path, r"\?.*$", "")), "/+$", "")


def excluded_page_hits(valid_hits: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per listed page: valid hits it removed and near misses (case, query string or trailing slash) it kept."""
    listed = excluded.select("request").distinct()
    keys = listed.select(F.col("request").alias("listed"), _cut(F.col("request")).alias("cut"))
    exact = listed.select(F.col("request").alias("exact_hit"))
    hits = (valid_hits.select("request")
            .join(exact, F.col("request") == F.col("exact_hit"), "left")
            .withColumn("cut", _cut(F.col("request"))))
    matched = hits.join(keys, "cut")
    counts = (matched.groupBy("listed")
              .agg(F.sum(F.when(F.col("request") == F.col("listed"), 1).otherwise(0)).cast("bigint").alias("removed"),
                   F.sum(F.when(F.col("exact_hit").isNull(), 1).otherwise(0)).cast("bigint").alias("near_kept")))
    out = listed.join(counts, listed["request"] == counts["listed"], "left")
    return out.select(listed["request"], F.coalesce("removed", F.lit(0)).alias("removed"),
                      F.coalesce("near_kept", F.lit(0)).alias("near_kept"))


def hot_user_report(visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients holding at least ``min_share`` of all clean hits, with their session count and longest session.

    Works from the visit table (one row per session). The clients' totals are checkpointed, so the
    grand total and the report read them back instead of sessionising again.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    per = (visits.groupBy("guid")
           .agg(F.sum("pageVisits").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("sessions"),
                F.max("pageVisits").cast("bigint").alias("longest_session")).checkpoint())
    total = per.agg(F.sum("hits")).first()[0] or 1  # without hits there is no client to divide for
    return (per.withColumn("share", F.col("hits") / F.lit(float(total)))
            .filter(F.col("share") >= min_share)
            .select("guid", "hits", "share", "sessions", "longest_session"))


def session_rule_comparison(hits: DataFrame, bucket_s: int = K.STITCH_BUCKET_S) -> DataFrame:
    """Per day of session start: sessions under the at-most and the below 30-minute rules, and hit
    pairs exactly 30 minutes apart (by the later hit's day).

    Whether a hit opens a session depends only on the gap before it, so one pass gives all three.
    """
    gap = F.col("gap_prev_ms")

    def hits_where(condition) -> "F.Column":
        return F.count_if(F.coalesce(condition, F.lit(False)))

    return (K.stitched_hits(hits, bucket_s).groupBy(L.day_key(F.col("time_local")).alias("dt"))
            .agg(hits_where(gap.isNull() | (gap > K.SESSION_GAP_MS)).alias("visits_inclusive"),
                 hits_where(gap.isNull() | (gap >= K.SESSION_GAP_MS)).alias("visits_strict"),
                 hits_where(gap == K.SESSION_GAP_MS).alias("boundary_gaps"))
            .filter("visits_strict > 0"))


def proxy_hits_by_utc_hour(proxy: DataFrame) -> DataFrame:
    """Proxy hits per UTC hour after normalising web-log times; unreadable times under 'unknown'."""
    from clickflow.operators.timekeys import normalize_log_time
    t = normalize_log_time(proxy)
    hour = F.when(F.col("log_time").isNull(), F.lit("unknown")).otherwise(
        F.concat(L.day_key(F.col("log_time")), F.substring("log_time", 12, 2)))
    return (t.groupBy(hour.alias("hour_key"))
            .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("guid").alias("clients"),
                 F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.sum(F.when(F.col("status") >= 400, 1).otherwise(0)).cast("bigint").alias("errors")))
