"""Streams over landed change-log entries and change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import change_state as ST
from clickflow.operators import changes as C
from clickflow.operators.payloads import decode_changes, encode_changes
from clickflow.schemas import BINLOG_ENTRY_SCHEMA, CHANGE_MESSAGE_SCHEMA
from clickflow.sources.topic import as_messages
from clickflow.streaming.state import EpochState, _exists

KEY = ("batch_id", "entry_seq", "row_no")
DAY_MS = 86_400_000


def read_entry_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Landed binlog entry files as a stream, explicit schema, limited files per micro-batch."""
    reader = spark.readStream.schema(BINLOG_ENTRY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def read_message_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int = 1000) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_changes(entries: DataFrame, topic: str, checkpoint: str, sink: str | None = None,
                   kafka_options: dict[str, str] | None = None, tables: str = C.MATCH_ALL,
                   layout: str = "shop") -> None:
    """The change relay as a stream: drop markers and unsubscribed tables, flatten, encode, publish.

    Progress is the query checkpoint: a restart replays the micro-batches that were not
    committed. To a folder ``sink`` each record lands exactly once; to Kafka
    (``kafka_options``, needs the connector) at least once.
    """
    records = C.change_records(C.filter_change_entries(entries, tables))
    messages = as_messages(encode_changes(records, layout), topic, keep=KEY)
    if kafka_options:
        writer = (messages.select("topic", "key", "value").writeStream.format("kafka").options(**kafka_options))
    elif sink:
        writer = messages.writeStream.format("parquet").option("path", sink)
    else:
        raise ValueError("give kafka_options or a sink folder")
    _run(writer.option("checkpointLocation", checkpoint))


def cdc_json_relay_stream(entries: DataFrame, sink: str, checkpoint: str, tables: str = C.MATCH_ALL) -> None:
    """Entries to JSON change documents as JSON lines, micro-batch by micro-batch, with no state."""
    records = C.change_records(C.filter_change_entries(entries, tables))
    docs = C.changes_to_json(records, key=(*KEY, "logfileName", "logfileOffset"))
    _run(docs.writeStream.format("json").option("path", sink).option("checkpointLocation", checkpoint))


DEDUPE_STATE = T.StructType([
    T.StructField("value", T.BinaryType()), T.StructField("first", T.StructType([
        T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])),
    T.StructField("copies", T.LongType()), T.StructField("last_ms", T.LongType())])
DEDUPE_OUT = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("copies", T.LongType()), T.StructField("corrupt", T.BooleanType()),
    T.StructField("tableName", T.StringType()), T.StructField("eventType", T.StringType()),
    T.StructField("columns", T.MapType(T.StringType(), T.StringType()))])


def _dedupe_out(groups: DataFrame) -> DataFrame:
    kept = groups.select(F.col("first.kafka_partition").alias("kafka_partition"),
                         F.col("first.kafka_offset").alias("kafka_offset"), "copies", "value")
    # Stored state is read back from files, so the payload column is a plain attribute here.
    return decode_changes(kept).select("kafka_partition", "kafka_offset", "copies", "corrupt", "tableName",
                                       "eventType", "columns")


def _dedupe_step(window_ms: int):
    def step(batch: DataFrame, state: DataFrame | None, wm: int | None):
        partial = (batch.groupBy("value")
                   .agg(F.min(F.struct("kafka_partition", "kafka_offset")).alias("first"),
                        F.count(F.lit(1)).alias("copies"),
                        F.max(F.unix_millis(F.col("msg_timestamp"))).alias("last_ms")))
        merged = partial if state is None else state.unionByName(partial)
        groups = merged.groupBy("value").agg(F.min("first").alias("first"),
                                             F.sum("copies").cast("bigint").alias("copies"),
                                             F.max("last_ms").alias("last_ms"))
        closed = F.lit(False) if wm is None else (F.col("last_ms") + window_ms < F.lit(wm))
        return _dedupe_out(groups.filter(closed)), groups.filter(~closed)
    return step


def dedupe_change_messages_stream(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                                  window_ms: int = DAY_MS, end_of_input: bool = True) -> EpochState:
    """Decode the message stream keeping one row per byte-equal payload, with its copy count.

    A payload stays in state until ``window_ms`` of message time have passed since its latest
    copy (resends follow each other within that window), then its earliest copy is emitted
    once, decoded. Messages that arrive behind the watermark are never lost: a payload seen for the
    first time is emitted at once, however late; a resend later than the window counts as new. Counting
    is combined per task before the shuffle, so a payload sent very many times is cheap.
    """
    st = EpochState(spark, f"{checkpoint}/state", output, DEDUPE_STATE, DEDUPE_OUT, _dedupe_step(window_ms),
                    _dedupe_out, F.unix_millis(F.col("msg_timestamp")), window_ms, keep_late=True)
    _run(messages.writeStream.foreachBatch(st).option("checkpointLocation", f"{checkpoint}/query"))
    if end_of_input:
        st.finish()
    return st


SNAPSHOT_BUCKETS = 64


def _bucket_of_key() -> F.Column:
    return F.pmod(F.xxhash64("schemaName", "tableName", "id"), F.lit(SNAPSHOT_BUCKETS)).cast("int")


class SnapshotMerge:
    """Merge each micro-batch's change records into a snapshot table split into key-hash buckets.

    Only the buckets touched by a micro-batch are read, merged and rewritten (dynamic
    partition overwrite). The table keeps tombstones for deleted keys, and a change that is
    not newer in binlog order than a key's stored position loses, so replays and
    redeliveries change nothing.
    """

    def __init__(self, spark: SparkSession, table: str, staging: str):
        self.spark, self.table, self.staging = spark, table.rstrip("/"), staging.rstrip("/")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        changes = ST.keyed_changes(C.change_records(batch)).withColumn("bucket", _bucket_of_key()).persist()
        try:
            buckets = [r[0] for r in changes.select("bucket").distinct().collect()]
            if not buckets:
                return
            fresh = changes.drop("bucket")
            if _exists(self.spark, f"{self.table}/_SUCCESS") or _exists(self.spark, self.table):
                stored = self.spark.read.parquet(self.table).filter(F.col("bucket").isin(buckets)).drop("bucket")
                merged = ST.merge_state(stored, fresh)
            else:
                merged = ST.latest_state(fresh)
            stage = f"{self.staging}/epoch={epoch}"
            merged.withColumn("bucket", _bucket_of_key()).write.mode("overwrite").parquet(stage)
            (self.spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(self.table))
        finally:
            changes.unpersist()

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.table).filter(~F.col("deleted")).select(*ST.SNAPSHOT_COLUMNS)


def apply_changes_snapshot_stream(spark: SparkSession, entries: DataFrame, table: str, checkpoint: str) -> SnapshotMerge:
    """Keep the current-state snapshot at ``table`` up to date from a change-log entry stream."""
    merge = SnapshotMerge(spark, table, f"{checkpoint}/staging")
    _run(entries.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/query"))
    return merge
