"""Change-data jobs over a data folder holding ``binlog_entries``, ``change_messages`` and ``change_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow import tables
from clickflow.operators import change_reports as R
from clickflow.operators import change_state as ST
from clickflow.operators import changes as C
from clickflow.operators.change_docs import conform_change_records
from clickflow.operators.landing import LANDED_COLUMNS, land_change_records
from clickflow.operators.orders import category_sales_daily
from clickflow.operators.payloads import dead_letter_payloads, decode_changes, encode_changes
from clickflow.session import run_dir, use_utc
from clickflow.sources.change_log import read_change_entries, read_change_messages
from clickflow.sources.topic import publish_changes, read_published

DEFAULT_TOPIC = "shop_changes"
KEY = ["batch_id", "entry_seq", "row_no"]


def load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.spread(read_change_entries(spark, tables.table_path(data_dir, "binlog_entries")))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.change_records(load_entries(spark, data_dir))


def read_change_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_entries(spark, data_dir)


def filter_change_entries_job(spark: SparkSession, data_dir: str, tables_re: str = C.MATCH_ALL) -> DataFrame:
    return C.filter_change_entries(load_entries(spark, data_dir), tables_re).select(
        "batch_id", "entry_seq", "schema_name", "table_name", "event_type")


def change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_records(spark, data_dir)


def change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.change_audit(load_entries(spark, data_dir))


def conform_change_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change documents; rows with an error are also written, with their raw body, to a quarantine folder."""
    use_utc(spark)
    out = run_dir(spark, "conform_change_records")
    typed = conform_change_records(tables.load(spark, data_dir, "change_docs"))
    typed.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    stored.filter(F.col("error").isNotNull()).select("doc_id", "received_at", "error", "body") \
        .write.mode("overwrite").parquet(f"{out}_quarantine")
    return stored.select("doc_id", "error", "logfileName", "logfileOffset", "executeTime", "schemaName",
                         "tableName", "eventType", "columns")


def changes_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.changes_to_json(load_records(spark, data_dir))


def last_change_per_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.last_change_per_batch(load_entries(spark, data_dir))


def merged_change_per_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.merged_change_per_batch(load_entries(spark, data_dir))


def encode_changes_job(spark: SparkSession, data_dir: str, layout: str = "shop") -> DataFrame:
    return encode_changes(load_records(spark, data_dir), layout)


def decode_changes_job(spark: SparkSession, data_dir: str, layout: str = "shop") -> DataFrame:
    use_utc(spark)
    messages = tables.spread(read_change_messages(spark, tables.table_path(data_dir, "change_messages")))
    return decode_changes(messages, layout).select(
        "kafka_partition", "kafka_offset", "corrupt", "logfileName", "logfileOffset", "executeTime", "schemaName",
        "tableName", "eventType", "columns")


def dead_letter_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return dead_letter_payloads(tables.spread(read_change_messages(spark, tables.table_path(data_dir, "change_messages"))))


def publish_changes_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Encoded change records published to a folder sink; returns what the sink holds."""
    out = run_dir(spark, "publish_changes")
    publish_changes(encode_changes(load_records(spark, data_dir)), topic, path=out)
    return read_published(spark, out).select("topic", "value")


def cdc_json_relay_job(spark: SparkSession, data_dir: str, tables_re: str = C.MATCH_ALL) -> DataFrame:
    """Filtered entries -> change records -> JSON lines in a folder; returns the documents read back."""
    out = run_dir(spark, "cdc_json_relay")
    records = C.change_records(C.filter_change_entries(load_entries(spark, data_dir), tables_re))
    docs = C.changes_to_json(records, key=("batch_id", "entry_seq", "row_no", "logfileName", "logfileOffset"))
    docs.write.mode("overwrite").json(out)
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("entry_seq", T.LongType()),
                           T.StructField("row_no", T.IntegerType()), T.StructField("logfileName", T.StringType()),
                           T.StructField("logfileOffset", T.LongType()), T.StructField("json", T.StringType())])
    return spark.read.schema(schema).json(out).select(*KEY, "json")


def cdc_protobuf_roundtrip_job(spark: SparkSession, data_dir: str, layout: str = "shop") -> DataFrame:
    """Merged per-batch changes encoded, published to a folder, read back and decoded."""
    out = run_dir(spark, "cdc_protobuf_roundtrip")
    merged = C.merged_change_per_batch(load_entries(spark, data_dir))
    publish_changes(encode_changes(merged, layout, key=("batch_id",)), DEFAULT_TOPIC, path=out, keep=("batch_id",))
    decoded = decode_changes(read_published(spark, out).select("batch_id", "value"), layout)
    return decoded.select("batch_id", "corrupt", "logfileName", "logfileOffset", "executeTime", "schemaName",
                          "tableName", "eventType", "columns")


def cdc_reference_relay_job(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The lossy relay: one record per batch, encoded and published.

    The batches are acknowledged (written to an ``acks`` folder) only after the publish
    has completed.
    """
    out = run_dir(spark, "cdc_reference_relay")
    last = C.last_change_per_batch(load_entries(spark, data_dir))
    publish_changes(encode_changes(last, "shop", key=("batch_id",)), topic, path=f"{out}/topic", keep=("batch_id",))
    sent = read_published(spark, f"{out}/topic")
    sent.select("batch_id").distinct().write.mode("overwrite").parquet(f"{out}/acks")
    return sent.select("batch_id", "topic", "value")


def apply_changes_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot state built from the change records, then the same input merged again (a no-op)."""
    out = run_dir(spark, "apply_changes_snapshot")
    changes = ST.keyed_changes(load_records(spark, data_dir))
    ST.latest_state(changes).write.mode("overwrite").parquet(f"{out}/v1")
    ST.merge_state(spark.read.parquet(f"{out}/v1"), changes).write.mode("overwrite").parquet(f"{out}/v2")
    state = spark.read.parquet(f"{out}/v2")
    return state.filter(~F.col("deleted")).select(*ST.SNAPSHOT_COLUMNS)


def category_sales_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per day and category: the goods dump brought up to date from the change log, and all order items."""
    records = load_records(spark, data_dir).filter("schemaName = 'shop'")
    goods = ST.dumped_state(tables.load(spark, data_dir, "goods_dump"), "shop", "goods")
    return category_sales_daily(ST.apply_changes_snapshot(records.filter("tableName = 'order_items'")),
                                ST.apply_changes_snapshot(records.filter("tableName = 'goods'"), goods))


def row_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.row_version_history(load_records(spark, data_dir))


def change_volume_by_table_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.change_volume_by_table_hour(load_records(spark, data_dir))


def transaction_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.transaction_sizes(load_entries(spark, data_dir))


def redelivered_entries_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.redelivered_entries_report(load_entries(spark, data_dir))


def change_records_daily_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records landed by commit day, then landed again from the same input (no duplicates)."""
    out = run_dir(spark, "change_records_daily_landing")
    records = load_records(spark, data_dir)
    land_change_records(spark, records, f"{out}/table", f"{out}/staging1", table_exists=False)
    land_change_records(spark, records, f"{out}/table", f"{out}/staging2", table_exists=True)
    schema = T.StructType([f for f in spark.read.parquet(f"{out}/table").schema.fields if f.name != "dt"]
                          + [T.StructField("dt", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out}/table").select(*LANDED_COLUMNS)
