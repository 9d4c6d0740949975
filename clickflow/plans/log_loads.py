"""Loading a growing folder of text logs into lasting daily tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import logline as L
from clickflow.operators import fragments as K
from clickflow.operators import sessions as S
from clickflow.operators import weblog as W
from clickflow.session import use_utc
from clickflow.sources.daily_parquet import write_daily_partition
from clickflow.sources.text_logs import FILE, log_files
from clickflow.streaming.state import _exists

HITS = ("valid boolean, remote_addr string, remote_user string, time_local string, request string, status string, "
        "body_bytes_sent string, http_referer string, http_user_agent string, guid string, source_file string, dt string, run int")
VIEWS = ("session string, remote_addr string, time_local string, request string, visit_step int, page_staylong bigint, "
         "htp_referer string, http_user_agent string, body_bytes_send string, status string, guid string, dt string")
#: What page views and visits need of the stitched hits.
STAGED = ("session", "remote_addr", "time_local", "request", "visit_step", "page_staylong", "http_referer", "http_user_agent",
          "body_bytes_sent", "status", "guid", "run")
LOADED = "source_file string, lines bigint, hits bigint, first_dt string, last_dt string, run int"


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written there yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_new_logs(spark: SparkSession, folder: str, target: str, excluded: DataFrame) -> DataFrame:
    """Load the log files below ``folder`` that no earlier run has loaded; returns the record of all loaded files.

    ``target`` keeps ``weblog_origin``, ``click_pageviews`` and ``click_stream_visit`` by day, and ``loaded_files``.
    Hits are added beside those of earlier runs. Page views and visits are replaced on the days of
    sessions that got new hits; a session may go back days before them. Only hits since the start of the earliest
    session that could still change are read again.

    The record of files is written last. A run that failed before is repeated under the same number, and
    replaces what it had written. Files must not change or go once they have been loaded. One run may write at a time.
    """
    use_utc(spark)
    record = f"{target}/loaded_files"
    loaded = stored(spark, record, LOADED)
    # Only names of new files come to the driver: the reader needs them as its list of inputs.
    new = log_files(spark, folder).join(loaded.select("source_file"), "source_file", "left_anti").collect()
    if not new:
        return loaded
    run = (loaded.agg(F.max("run")).first()[0] or 0) + 1
    lines = spark.read.text([f.path for f in new]).select(F.col(FILE).alias("source_file"), "value")

    hits = W.clean_lines(lines, excluded).select(*W.HIT_COLUMNS, "source_file", L.day_key(F.col("time_local")).alias("dt"), F.lit(run).alias("run"))
    (hits.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "run")
     .parquet(f"{target}/weblog_origin"))
    all_hits = stored(spark, f"{target}/weblog_origin", HITS)
    fresh = all_hits.filter(F.col("run") == run)
    first = fresh.agg(F.min("time_local")).first()[0]
    if first is not None:
        _replace_sessions(spark, target, all_hits, run, first)

    counts = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    kept = fresh.groupBy("source_file").agg(F.count(F.lit(1)).alias("hits"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    names = spark.createDataFrame([(f.source_file,) for f in new], "source_file string")
    (names.join(counts, "source_file", "left").join(kept, "source_file", "left").fillna(0, ["lines", "hits"])
     .withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(record))
    return stored(spark, record, LOADED)


def _replace_sessions(spark: SparkSession, target: str, all_hits: DataFrame, run: int, first: str) -> None:
    """Rebuild the days of all sessions with hits of ``run``, the first of which was at ``first``."""
    views_path, visits_path, staging = f"{target}/click_pageviews", f"{target}/click_stream_visit", f"{target}/staging/run={run}"
    views = stored(spark, views_path, VIEWS)
    visits_schema = S.click_stream_visit(views.drop("dt")).schema.add("dt", "string")
    visits = stored(spark, visits_path, visits_schema)
    # Visits that ended longer before the first new hit than a session's gap stay as they are.
    def near_new(time: str) -> Column:
        return L.hit_epoch_ms(F.col(time)) >= L.hit_epoch_ms(F.lit(first)) - K.SESSION_GAP_MS

    may_change = near_new("outTime")
    since = min(first, visits.filter(may_change).agg(F.min("inTime")).first()[0] or first)

    recent = all_hits.filter((F.col("dt") >= since[:10].replace("-", "")) & (F.col("time_local") >= since))
    stitched = K.stitched_hits(recent.drop("dt"), inclusive=True, ties=[*K.TIE_BREAK, "run"])
    stitched.select(*STAGED, L.day_key(F.col("time_local")).alias("dt")).write.mode("overwrite").parquet(f"{staging}/hits")
    again = spark.read.parquet(f"{staging}/hits")
    changed = again.groupBy("session").agg(F.max("run").alias("run"), F.collect_set("dt").alias("days")).filter(F.col("run") == run)
    days = [r.dt for r in changed.select(F.explode("days").alias("dt")).distinct().collect()]

    rebuilt = K.as_pageviews(again)
    new_visits = S.click_stream_visit(rebuilt).filter(may_change)
    closed = visits.filter(~may_change)
    # What stays of these days is set aside before either table changes; all else comes from the staged hits.
    for table, path in ((views.join(closed.select("session"), "session", "left_semi"), f"{staging}/views"), (closed, f"{staging}/visits")):
        table.filter(F.col("dt").isin(days)).write.mode("overwrite").parquet(path)
    # A visit with a late enough hit is among the new ones; only earlier hits have to look for theirs.
    new_views = rebuilt.filter(near_new("time_local")).unionByName(
        rebuilt.filter(~near_new("time_local")).join(new_visits.select("session"), "session", "left_semi"))
    for out, path, schema, new, time in ((views_path, f"{staging}/views", views.schema, new_views, "time_local"),
                                         (visits_path, f"{staging}/visits", visits.schema, new_visits, "inTime")):
        table = new.withColumn("dt", L.day_key(F.col(time))).unionByName(spark.read.schema(schema).parquet(path))
        write_daily_partition(table.filter(F.col("dt").isin(days)), out, days)
