"""Operations reports over change-log entries and change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.changes import MARKERS, is_data_entry, qualified_name


def change_volume_by_table_hour(records: DataFrame) -> DataFrame:
    """Changed rows and entries per UTC hour of commit, schema, table and event type.

    A record is identified by its position (log file, offset, row), so redelivered copies
    count once.
    """
    hour = F.date_format(F.timestamp_millis(F.col("executeTime")), "yyyyMMddHH")
    return (records.groupBy(hour.alias("hour_key"), "schemaName", "tableName", "eventType")
            .agg(F.countDistinct("logfileName", "logfileOffset", "row_no").alias("changes"),
                 F.countDistinct("logfileName", "logfileOffset").alias("entries")))


def transaction_sizes(entries: DataFrame) -> DataFrame:
    """Size and duration of each transaction, from a begin marker to the next end marker of its batch.

    Identified by the begin marker's log position, so redelivered batches count once.
    The window runs per poll batch, which the source bounds in size.
    """
    w = Window.partitionBy("batch_id").orderBy("entry_seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begin = F.col("entry_type") == MARKERS[0]
    marked = (entries
              .withColumn("_begin_seq", F.max(F.when(begin, F.col("entry_seq"))).over(run))
              .withColumn("_end_seq", F.max(F.when(F.col("entry_type") == MARKERS[1], F.col("entry_seq"))).over(run))
              .filter(F.col("_begin_seq").isNotNull()
                      & (F.col("_end_seq").isNull() | (F.col("_end_seq") < F.col("_begin_seq"))
                         | (F.col("_end_seq") == F.col("entry_seq")))))
    data = is_data_entry()
    tx = (marked.groupBy("batch_id", "_begin_seq")
          .agg(F.max_by(F.struct("logfile_name", "logfile_offset", "execute_time"),
                        F.when(begin, F.lit(1)).otherwise(F.lit(0))).alias("b"),
               F.max(F.when(F.col("entry_type") == MARKERS[1], F.col("execute_time"))).alias("end_time"),
               F.sum(F.when(data, 1).otherwise(0)).cast("int").alias("data_entries"),
               F.sum(F.when(data, F.size(F.coalesce(F.col("rows"), F.array())))
                     .otherwise(0)).cast("int").alias("changed_rows"),
               F.countDistinct(F.when(data, qualified_name())).cast("int").alias("tables")))
    out = tx.select(F.col("b.logfile_name").alias("logfile_name"), F.col("b.logfile_offset").alias("begin_offset"),
                    "data_entries", "changed_rows", "tables",
                    (F.col("end_time") - F.col("b.execute_time")).alias("duration_ms"))
    return out.dropDuplicates(["logfile_name", "begin_offset"])


def redelivered_entries_report(entries: DataFrame) -> DataFrame:
    """Log positions delivered in more than one row, with the batches and whether all copies agree."""
    content = F.to_json(F.struct("entry_type", "schema_name", "table_name", "event_type", "rows"),
                        {"ignoreNullFields": "false"})
    return (entries.groupBy("logfile_name", "logfile_offset")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("batch_id").alias("first_batch"),
                 F.max("batch_id").alias("last_batch"), F.min(content).alias("_lo"), F.max(content).alias("_hi"))
            .filter(F.col("deliveries") > 1)
            .select("logfile_name", "logfile_offset", "deliveries", "first_batch", "last_batch",
                    (F.col("_lo") == F.col("_hi")).alias("same_content")))
