"""Streams that keep event-time state: visits, hourly windows, abandoned carts, carts matched with payments.

All of them use Spark's own state and watermark. A result is appended once, when the watermark (the latest
event time seen, less ``delay``) has passed it, and hits behind the watermark are left out, so the delay
must exceed the lateness of the input. A stopped stream goes on from its checkpoint.

What is open stays open while no later hit arrives. ``close_input`` ends an input that is complete: it lands
one line from the far future, which moves the watermark past everything. The line's own results never close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from clickflow.functions import logline as L
from clickflow.operators.fragments import SESSION_GAP_MS, session_id
from clickflow.sources.access_log import ACCESS_LINE_SCHEMA

DELAY = "4 days"
END_TIME = "9999-12-01 00:00:00"
END_LINE = f'end-of-input - - - {END_TIME} "GET / HTTP/1.1" 200 0 "-" "-"'


def close_input(spark: SparkSession, folder: str) -> None:
    """Land the line that ends the stream of access-log lines in ``folder``; later lines would all be late."""
    end = spark.createDataFrame([("end-of-input", 1, None, END_LINE)], ACCESS_LINE_SCHEMA)
    end.coalesce(1).write.mode("append").parquet(folder)


def append_results(results: DataFrame, output: str, checkpoint: str) -> None:
    """Take in all hits that have arrived, and append what is closed by now to the Parquet folder ``output``."""
    query = (results.writeStream.format("parquet").outputMode("append").option("path", output)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _timed(hits: DataFrame, delay: str) -> DataFrame:
    return hits.withColumn("event_time", L.hit_timestamp(F.col("time_local"))).withWatermark("event_time", delay)


def hourly_hits(hits: DataFrame, delay: str = DELAY) -> DataFrame:
    """Hits and bytes sent per hour of a stream of clean hits."""
    hours = _timed(hits, delay).groupBy(F.window("event_time", "1 hour").alias("hour"))
    return (hours.agg(F.count(F.lit(1)).alias("hits"), F.coalesce(F.sum(L.digits_value(F.col("body_bytes_sent"))), F.lit(0)).alias("bytes"))
            .select(F.date_format("hour.start", "yyyy-MM-dd HH:mm:ss").alias("window_start"), "hits", "bytes"))


def _visits(hits: DataFrame, delay: str, gap_ms: int) -> GroupedData:
    """Hits by client and visit. A gap of exactly ``gap_ms`` continues the visit, hence the millisecond more."""
    return _timed(hits, delay).groupBy("guid", F.session_window("event_time", f"{gap_ms + 1} milliseconds"))


def visit_sessions(hits: DataFrame, delay: str = DELAY, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """First and last time and number of page views per visit of a stream of clean hits."""
    return (_visits(hits, delay, gap_ms)
            .agg(F.min("time_local").alias("inTime"), F.max("time_local").alias("outTime"), F.count(F.lit(1)).cast("int").alias("pageVisits"))
            .select("guid", "inTime", "outTime", "pageVisits"))


def abandoned_carts(hits: DataFrame, delay: str = DELAY, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits that saw the cart and no order page afterwards, from a stream of clean hits.

    Steps in one second are ordered by request, so there an order page counts as seen after the cart. State
    holds four times and a count per open visit, however many hits it has.
    """
    def latest(prefix: str) -> Column:
        return F.max(F.when(F.col("request").startswith(prefix), F.col("time_local")))

    return (_visits(hits, delay, gap_ms)
            .agg(F.min("time_local").alias("began"), latest("/cart").alias("cart_at"), latest("/order/").alias("ordered_at"),
                 F.max("time_local").alias("left_at"), F.count(F.lit(1)).cast("int").alias("page_views"))
            .where("cart_at IS NOT NULL AND (ordered_at IS NULL OR ordered_at < cart_at)")
            .select(session_id(F.col("guid"), F.col("began")).alias("session"), "guid", "cart_at", "left_at", "page_views"))


def cart_payments(hits: DataFrame, delay: str = DELAY, within_s: int = 3600) -> DataFrame:
    """Each look at the cart with the client's next payment page within ``within_s`` seconds, or none.

    An outer join of two streams, the cart hits and the payments, whose state is dropped once the
    watermark has passed the time limit. Repeated hits of one second are one. A busy client is spread over tasks: both
    sides are cut into stretches of the time limit, and a cart hit looks into its own and the next one.
    """
    timed = _timed(hits, delay).withColumn("stretch", F.floor(F.unix_seconds("event_time") / within_s))

    def requests(prefix: str) -> Column:
        # A condition on the event time stays above the watermark, which so moves with every hit.
        return F.when(F.col("event_time").isNotNull(), F.col("request").startswith(prefix))

    carts = (timed.where(requests("/cart")).dropDuplicates(["guid", "event_time"])
             .select("guid", F.col("event_time").alias("cart_time"), F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch")))
    payments = (timed.where(requests("/order/pay?")).dropDuplicates(["guid", "event_time"])
                .select(F.col("guid").alias("payer"), F.col("event_time").alias("paid_time"), F.col("stretch").alias("paid_stretch")))
    near = F.expr(f"guid = payer AND stretch = paid_stretch AND paid_time >= cart_time AND paid_time <= cart_time + INTERVAL {within_s} SECONDS")
    first = carts.join(payments, near, "left").groupBy("guid", "cart_time").agg(F.min("paid_time").alias("paid"))
    return first.select("guid", F.date_format("cart_time", L.TIME_FORMAT).alias("cart_at"), F.date_format("paid", L.TIME_FORMAT).alias("paid_at"),
                        (F.unix_seconds("paid") - F.unix_seconds("cart_time")).alias("wait_s"))
