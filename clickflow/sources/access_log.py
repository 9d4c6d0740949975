"""Landed access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines as stored: one row per physical line, with file name, position and arrival time.

    Reads the landing table with an explicit schema; nothing is trimmed, decoded or dropped.
    """
    return spark.read.schema(ACCESS_LINE_SCHEMA).parquet(path)

