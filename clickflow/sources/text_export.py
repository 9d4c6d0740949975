"""Text export of page views, one line per view, and its reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIT_FIELDS = ["remote_addr", "remote_user", "time_local", "request", "status", "body_bytes_sent",
              "http_referer", "http_user_agent", "guid"]
FIELD_SEP = "\u0001"


def pageview_lines(pageviews: DataFrame) -> DataFrame:
    """Format page views as '(' hit ',' session ',' step ',' stay ')'.

    ``hit`` is the ten hit fields (valid first) joined by U+0001, a null field as ''.
    Accepts page-view column names (htp_referer, body_bytes_send) or hit names; a missing
    field (the page-view table has no remote_user) is written as ''.
    """
    cols = set(pageviews.columns)

    def hit_field(name: str):
        alt = {"http_referer": "htp_referer", "body_bytes_sent": "body_bytes_send"}.get(name)
        if name in cols:
            col = F.col(name)
        elif alt in cols:
            col = F.col(alt)
        else:
            col = F.lit(None)
        return F.coalesce(col.cast("string"), F.lit(""))

    hit = F.concat_ws(FIELD_SEP, F.lit("true"), *[hit_field(n) for n in HIT_FIELDS])
    return pageviews.select(F.concat(F.lit("("), hit, F.lit(","), F.coalesce(F.col("session"), F.lit("")), F.lit(","),
                                     F.col("visit_step").cast("string"), F.lit(","),
                                     F.col("page_staylong").cast("string"), F.lit(")")).alias("value"))


def export_pageviews_text(pageviews: DataFrame, path: str) -> None:
    """Write page views as text lines to ``path`` (one file per partition of the input)."""
    pageview_lines(pageviews).write.mode("overwrite").text(path)


def read_pageviews_text(spark: SparkSession, path: str) -> DataFrame:
    """Read exported lines back into page-view columns, splitting on the last three commas."""
    lines = spark.read.text(path)
    m = r"(?s)^\((.*),([^,]*),([^,]*),([^,]*)\)$"
    hit = F.split(F.regexp_extract("value", m, 1), FIELD_SEP, -1)
    return lines.select(
        F.regexp_extract("value", m, 2).alias("session"),
        F.get(hit, 1).alias("remote_addr"),
        F.get(hit, 3).alias("time_local"),
        F.get(hit, 4).alias("request"),
        F.regexp_extract("value", m, 3).cast("int").alias("visit_step"),
        F.regexp_extract("value", m, 4).cast("bigint").alias("page_staylong"),
        F.get(hit, 7).alias("htp_referer"),
        F.get(hit, 8).alias("http_user_agent"),
        F.get(hit, 6).alias("body_bytes_send"),
        F.get(hit, 5).alias("status"),
        F.get(hit, 9).alias("guid"),
    )
