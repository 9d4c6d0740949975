"""Plain text log files, one log line per line of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE, ARRIVED = "_metadata.file_path", "_metadata.file_modification_time"
BLOCK = ["source_file", "block"]


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``: ``source_file``, as the readers here name it, and ``path``, to read it by."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col(FILE).alias("source_file"), "path")


def read_text_logs(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text logs as landed lines: ``source_file``, ``line_no``, ``received_at`` (the file's time) and ``value``.

    Lines end at LF, CR or CRLF. A large file is read in blocks by several tasks. Each numbers the lines of its
    own block, and a table with one row per block says how many lines came before it in the file.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(paths)
    lines = text.select(F.col(FILE).alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col(ARRIVED).alias("received_at"), "value", F.monotonically_increasing_id().alias("id"))
    blocks = lines.groupBy(*BLOCK).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*BLOCK, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(offsets, BLOCK).select("source_file", (F.col("id") + F.col("shift")).alias("line_no"),
                                                      "received_at", "value")


def read_text_log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """New text logs below ``folder`` as a stream of landed lines; a stream doesn't number them (``line_no`` is null)."""
    text = (spark.readStream.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files_per_trigger)
            .text(folder))
    return text.select(F.col(FILE).alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), F.col(ARRIVED).alias("received_at"), "value")
