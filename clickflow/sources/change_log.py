"""Change-log entries, change messages and change documents as landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.schemas import BINLOG_ENTRY_SCHEMA, CHANGE_MESSAGE_SCHEMA


def read_change_entries(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int = 16) -> DataFrame:
    """Landed binlog entries with their explicit nested schema (nothing inferred).

    As a stream, ``path`` is a folder of entry files; each micro-batch takes at most
    ``max_files_per_trigger`` new files, and the checkpoint of the consuming query records
    which files were processed.
    """
    if streaming:
        return (spark.readStream.schema(BINLOG_ENTRY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(path))
    return spark.read.schema(BINLOG_ENTRY_SCHEMA).parquet(path)


def read_change_messages(spark: SparkSession, path: str, streaming: bool = False,
                         max_files_per_trigger: int = 16) -> DataFrame:
    """Change messages as read from a topic and landed: topic, partition, offset, key, value, time."""
    if streaming:
        return (spark.readStream.schema(CHANGE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(path))
    return spark.read.schema(CHANGE_MESSAGE_SCHEMA).parquet(path)
