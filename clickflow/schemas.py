"""Schemas of the change-data tables."""

from pyspark.sql import types as T

COLUMN_IMAGE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                         T.StructField("value", T.StringType())]))

BINLOG_ENTRY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("entry_seq", T.LongType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("logfile_name", T.StringType()),
    T.StructField("logfile_offset", T.LongType()),
    T.StructField("execute_time", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([T.StructField("before", COLUMN_IMAGE),
                                                    T.StructField("after", COLUMN_IMAGE)]))),
])

COLUMNS_MAP = T.MapType(T.StringType(), T.StringType())

# The change record: six header fields and the changed row's columns.
CHANGE_RECORD_FIELDS = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
                        "columns"]

CHANGE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_timestamp", T.TimestampType()),
])
