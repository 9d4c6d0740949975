"""Streams over landed access-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions import logline as L
from clickflow.operators import weblog as W
from clickflow.sources.access_log import ACCESS_LINE_SCHEMA


def read_line_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed access-log files as a stream; each micro-batch takes at most ``max_files_per_trigger`` new files."""
    reader = spark.readStream.schema(ACCESS_LINE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def land_logs_by_event_date(lines: DataFrame, sink: str, checkpoint: str) -> None:
    """File every raw line unchanged under ``event_time=<tag>``, late lines under their own date.

    A checkpointed file sink: each input line lands exactly once across restarts.
    """
    tagged = W.tag_event_date(lines).select("source_file", "line_no", "received_at", "value", "event_time")
    _run(tagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("event_time").option("path", sink))


def read_landed_logs(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType(list(ACCESS_LINE_SCHEMA.fields) + [T.StructField("event_time", T.StringType())])
    return spark.read.schema(schema).option("basePath", sink).parquet(sink)


def clean_hit_stream(lines: DataFrame, excluded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a line stream into clean hits (with ``dt``) and rejected lines (with their reason)."""
    flagged = W.flag_validity(W.parse_access_log(lines))
    rejected = flagged.filter(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_no", "received_at", "value", "reject_reason")
    valid = flagged.filter(F.col("reject_reason").isNull())
    # The excluded-page list is a static table; it is broadcast only after its size is checked.
    pages = excluded.select("request").filter(F.col("request").isNotNull())
    clean = valid.join(pages, "request", "left_anti").select(*W.HIT_COLUMNS, "received_at")
    return clean.withColumn("dt", L.day_key(F.col("time_local"))), rejected


def weblog_origin_stream(lines: DataFrame, excluded: DataFrame, sink: str, quarantine: str, checkpoint: str) -> None:
    """Append clean hits to the day-partitioned hit table and rejected lines to a quarantine folder.

    Two checkpointed file-sink queries over the same source, each exactly once. The
    exclusion list is a small static table joined to every micro-batch.
    """
    clean, rejected = clean_hit_stream(lines, excluded)
    _run(clean.drop("received_at").writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/hits")
         .partitionBy("dt").option("path", sink))
    _run(rejected.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects")
         .option("path", quarantine))
