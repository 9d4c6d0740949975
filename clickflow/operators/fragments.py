"""Skew-resistant sessionisation by time buckets.

A very active client must not land on one task, so hits are never windowed per client.
Instead each client's hits are cut into fixed time buckets and sessionised inside each
(client, bucket) on its own (``session_fragments``). A *fragment* is the part of a session
inside one bucket. Fragments can be summarised (``fragment_bounds``) and linked into whole
sessions over the much smaller bounds table (``stitch_fragments``). Page views need less: one
row per bucket, linked to its neighbours and joined back onto the hits (``stitched_hits``). The result equals windowing
each client's hits in one piece, for any bucket size, because a session boundary between
two consecutive hits depends only on their gap.

Fragment numbers come from the data (time order), never from physical partitions, so a
retried task recomputes the same rows. Hits with equal time always share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import logline as L

SESSION_GAP_MS = 1_800_000
DEFAULT_STAY_MS = 60_000
BUCKET_S = 3600
# Whole page views use shorter buckets, which split the hits of a very active client further.
STITCH_BUCKET_S = 900

# Hits of one client in the same second are ordered by these fields, in byte order.
TIE_BREAK = ["request", "remote_addr", "status", "body_bytes_sent", "http_referer", "http_user_agent", "remote_user"]


def continues(gap: Column, gap_ms: int, inclusive: bool) -> Column:
    """True when a gap (ms) keeps two hits in one session."""
    return gap <= gap_ms if inclusive else gap < gap_ms


def session_id(guid: Column, first_time: Column) -> Column:
    """Deterministic session id: hex MD5 of guid, '&' and the session's first time_local."""
    return F.md5(F.concat(guid, F.lit("&"), first_time))


def with_bucket(hits: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Add ``ts_ms`` (epoch ms of time_local as UTC) and ``bucket`` (floor of epoch s / bucket_s)."""
    ts_ms = L.hit_epoch_ms(F.col("time_local"))
    return (hits.withColumn("ts_ms", ts_ms)
            .withColumn("bucket", F.floor(F.col("ts_ms") / F.lit(1000 * bucket_s)).cast("bigint")))


def session_fragments(hits: DataFrame, bucket_s: int = BUCKET_S, gap_ms: int = SESSION_GAP_MS,
                      inclusive: bool = False, default_ms: int = DEFAULT_STAY_MS) -> DataFrame:
    """Sessionise each (guid, bucket) on its own.

    Adds ``ts_ms``, ``bucket``, ``fragment`` (1.. per guid and bucket), ``frag_step`` (1.. per
    fragment), ``frag_stay`` (gap to the next hit of the fragment, else ``default_ms``),
    ``frag_last`` and the in-bucket gaps ``local_prev_ms``/``local_next_ms``. All windows
    share one partitioning and one sort.
    """
    return fragments_of(with_bucket(hits, bucket_s), gap_ms, inclusive, default_ms)


def fragments_of(keyed: DataFrame, gap_ms: int, inclusive: bool, default_ms: int, ties: Sequence[str] = TIE_BREAK) -> DataFrame:
    """:func:`session_fragments` of hits that have ``ts_ms`` and ``bucket`` already."""
    w = Window.partitionBy("guid", "bucket").orderBy("ts_ms", *ties)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_gap = F.col("ts_ms") - F.lag("ts_ms").over(w)
    next_gap = F.lead("ts_ms").over(w) - F.col("ts_ms")
    staged = (keyed
              .withColumn("local_prev_ms", prev_gap)
              .withColumn("local_next_ms", next_gap)
              .withColumn("local_next_request", F.lead("request").over(w))
              .withColumn("bucket_step", F.row_number().over(w))
              .withColumn("_new", F.col("local_prev_ms").isNull()
                          | ~continues(F.col("local_prev_ms"), gap_ms, inclusive)))
    next_continues = F.col("local_next_ms").isNotNull() & continues(F.col("local_next_ms"), gap_ms, inclusive)
    new = F.col("_new")
    return (staged
            .withColumn("fragment", F.sum(new.cast("int")).over(run))
            .withColumn("frag_step", (F.col("bucket_step") - F.max(F.when(new, F.col("bucket_step"))).over(run) + 1)
                        .cast("int"))
            # Running values of the fragment's first hit; on its last hit they describe the fragment.
            .withColumn("frag_first_ms", F.max(F.when(new, F.col("ts_ms"))).over(run))
            .withColumn("frag_first_time", F.max(F.when(new, F.col("time_local"))).over(run))
            .withColumn("frag_first_request", F.last(F.when(new, F.col("request")), ignorenulls=True).over(run))
            .withColumn("first_ms", F.first("ts_ms").over(run))
            .withColumn("first_request", F.first("request").over(run))
            .withColumn("frag_last", ~next_continues)
            .withColumn("frag_stay", F.when(next_continues, F.col("local_next_ms")).otherwise(F.lit(default_ms))
                        .cast("bigint"))
            .drop("_new"))


def fragment_bounds(fragments: DataFrame) -> DataFrame:
    """One row per (guid, bucket, fragment): first and last time and hit count.

    Read off the last hit of each fragment, which carries the fragment's running values,
    so this is a filter: no aggregation, sort or shuffle.
    """
    return (fragments.filter(F.col("frag_last"))
            .select("guid", "bucket", "fragment", F.col("frag_first_time").alias("first_time"),
                    F.col("time_local").alias("last_time"), F.col("frag_first_ms").alias("first_ms"),
                    F.col("ts_ms").alias("last_ms"), F.col("frag_first_request").alias("first_request"),
                    F.col("frag_step").cast("bigint").alias("hits")))


def stitch_fragments(bounds: DataFrame, gap_ms: int = SESSION_GAP_MS, inclusive: bool = False,
                     default_ms: int = DEFAULT_STAY_MS) -> DataFrame:
    """Link fragments of one guid that continue one session, across any number of buckets.

    Runs on the bounds table (a few rows per client and bucket). Adds ``session``,
    ``step_offset`` (hits of earlier fragments of the session), ``tail_stay`` (gap from the
    fragment's last hit to the next fragment when that one continues, else ``default_ms``),
    ``seq_offset`` (hits of all earlier fragments of the guid), the neighbouring fragments'
    edges ``prev_last_ms`` / ``next_first_ms`` and ``tail_next_request``, the first request of
    the next fragment when it continues the session.
    """
    w = Window.partitionBy("guid").orderBy("first_ms", "bucket", "fragment")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (bounds
              .withColumn("prev_last_ms", F.lag("last_ms").over(w))
              .withColumn("next_first_ms", F.lead("first_ms").over(w))
              .withColumn("next_first_request", F.lead("first_request").over(w))
              .withColumn("seq_offset", (F.sum("hits").over(run) - F.col("hits")))
              .withColumn("_new", F.col("prev_last_ms").isNull()
                          | ~continues(F.col("first_ms") - F.col("prev_last_ms"), gap_ms, inclusive)))
    tail_gap = F.col("next_first_ms") - F.col("last_ms")
    tail_continues = F.col("next_first_ms").isNotNull() & continues(tail_gap, gap_ms, inclusive)
    return (staged
            .withColumn("_chain_first", F.max(F.when(F.col("_new"), F.col("first_time"))).over(run))
            .withColumn("_chain_offset", F.max(F.when(F.col("_new"), F.col("seq_offset"))).over(run))
            .withColumn("session", session_id(F.col("guid"), F.col("_chain_first")))
            .withColumn("session_start", F.col("_chain_first"))
            .withColumn("step_offset", (F.col("seq_offset") - F.col("_chain_offset")).cast("int"))
            .withColumn("tail_stay", F.when(tail_continues, tail_gap).otherwise(F.lit(default_ms)).cast("bigint"))
            .withColumn("tail_next_request", F.when(tail_continues, F.col("next_first_request")))
            .withColumn("tail_continues", tail_continues)
            .drop("_chain_first", "_chain_offset", "_new"))


def bucket_bounds(fragments: DataFrame) -> DataFrame:
    """One row per (guid, bucket), read off the bucket's last hit: its first and last hit, and its last fragment.

    Like :func:`fragment_bounds` this is a filter, without a shuffle of its own.
    """
    return (fragments.filter(F.col("local_next_ms").isNull())
            .select("guid", "bucket", "first_ms", "first_request", F.col("ts_ms").alias("last_ms"),
                    F.col("bucket_step").alias("hits"), "fragment", "frag_step", "frag_first_time"))


def stitch_buckets(bounds: DataFrame, gap_ms: int = SESSION_GAP_MS, inclusive: bool = False) -> DataFrame:
    """What the hits of each (guid, bucket) must know of the guid's other buckets.

    Only a bucket's first fragment can go on with an earlier session. ``carried`` tells where
    that session began (time, and hits of the guid before it) and is null if there is none.
    ``seq_offset`` counts the guid's hits in earlier buckets; ``prev_last_ms``, ``next_first_ms`` and
    ``next_first_request`` are the neighbouring hits.
    """
    w = Window.partitionBy("guid").orderBy("bucket")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = (bounds
              .withColumn("prev_last_ms", F.lag("last_ms").over(w))
              .withColumn("next_first_ms", F.lead("first_ms").over(w))
              .withColumn("next_first_request", F.lead("first_request").over(w))
              .withColumn("seq_offset", F.coalesce(F.sum("hits").over(before), F.lit(0))))
    goes_on = F.coalesce(continues(F.col("first_ms") - F.col("prev_last_ms"), gap_ms, inclusive), F.lit(False))
    begun = F.when((F.col("fragment") > 1) | ~goes_on,
                   F.struct(F.col("frag_first_time").alias("time"),
                            (F.col("seq_offset") + F.col("hits") - F.col("frag_step")).alias("hits_before")))
    return (staged.withColumn("begun", begun)
            .select("guid", "bucket", "seq_offset", "prev_last_ms", "next_first_ms", "next_first_request",
                    F.when(goes_on, F.last("begun", ignorenulls=True).over(before)).alias("carried")))


def stitched_hits(hits: DataFrame, bucket_s: int = STITCH_BUCKET_S, gap_ms: int = SESSION_GAP_MS,
                  inclusive: bool = False, default_ms: int = DEFAULT_STAY_MS, ties: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Every hit with its true session, step, dwell time, per-guid sequence number and gaps.

    Adds ``session``, ``session_start``, ``visit_step``, ``page_staylong``, ``is_new``, ``seq``,
    ``gap_prev_ms``, ``gap_next_ms``, ``is_last`` (last hit of its session) and ``next_request`` (request of
    the next hit of the same session, null for the last) to the hit columns (plus ``ts_ms``
    and ``bucket``).

    The hits are shuffled once, by (guid, bucket). The small table of bucket bounds comes from the same
    shuffle and is joined back on its keys, so the hits stay where they are. A further column that the caller
    reads from the result belongs into ``ties``: without it there, the bounds would need a shuffle of their own.
    """
    # Both sides of the join drop rows without keys here, before they part, and so share one shuffle.
    keyed = with_bucket(hits, bucket_s).filter("guid IS NOT NULL AND bucket IS NOT NULL")
    frags = fragments_of(keyed, gap_ms, inclusive, default_ms, ties)
    joined = frags.drop("first_ms", "first_request").join(
        stitch_buckets(bucket_bounds(frags), gap_ms, inclusive), on=["guid", "bucket"], how="inner")
    carried = (F.col("fragment") == 1) & F.col("carried").isNotNull()
    goes_on = F.coalesce(continues(F.col("gap_next_ms"), gap_ms, inclusive), F.lit(False))
    return (joined
            .withColumn("seq", (F.col("seq_offset") + F.col("bucket_step")).cast("int"))
            .withColumn("session_start", F.when(carried, F.col("carried.time")).otherwise(F.col("frag_first_time")))
            .withColumn("session", session_id(F.col("guid"), F.col("session_start")))
            .withColumn("visit_step", F.when(carried, F.col("seq") - F.col("carried.hits_before"))
                        .otherwise(F.col("frag_step")).cast("int"))
            .withColumn("gap_prev_ms", F.coalesce("local_prev_ms", F.col("ts_ms") - F.col("prev_last_ms")))
            .withColumn("gap_next_ms", F.coalesce("local_next_ms", F.col("next_first_ms") - F.col("ts_ms")))
            .withColumn("page_staylong", F.when(goes_on, F.col("gap_next_ms")).otherwise(F.lit(default_ms)).cast("bigint"))
            .withColumn("is_new", F.col("visit_step") == 1)
            .withColumn("is_last", ~goes_on)
            .withColumn("next_request", F.when(goes_on, F.coalesce("local_next_request", "next_first_request"))))


PAGEVIEW_COLUMNS = ["session", "remote_addr", "time_local", "request", "visit_step", "page_staylong",
                    "htp_referer", "http_user_agent", "body_bytes_send", "status", "guid"]


def as_pageviews(stitched: DataFrame) -> DataFrame:
    """Project stitched hits to the page-view table layout."""
    return stitched.select(
        "session", "remote_addr", "time_local", "request", "visit_step", "page_staylong",
        F.col("http_referer").alias("htp_referer"), "http_user_agent",
        F.col("body_bytes_sent").alias("body_bytes_send"), "status", "guid")


def click_pageviews_skew_safe(hits: DataFrame, bucket_s: int = BUCKET_S, inclusive: bool = False,
                              gap_ms: int = SESSION_GAP_MS, default_ms: int = DEFAULT_STAY_MS) -> DataFrame:
    """Page views from bucket fragments, stitched; equal to plain page views under the same rule."""
    return as_pageviews(stitched_hits(hits, bucket_s, gap_ms, inclusive, default_ms))


def range_sort_hits(hits: DataFrame, partitions: int = 100) -> DataFrame:
    """Lay hits out in ``partitions`` evenly sized ranges, globally sorted by (guid, ts, tie-break).

    Range bounds come from a sample, so one busy client spreads over several ranges. Hits of one
    client at one time stay in one range.
    Adds ``part``, the range number.
    """
    keyed = hits if "ts_ms" in hits.columns else hits.withColumn("ts_ms", L.hit_epoch_ms(F.col("time_local")))
    order = ["guid", "ts_ms", *TIE_BREAK]
    return (keyed.repartitionByRange(partitions, "guid", "ts_ms")
            .sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()))
