"""Change-log entries to flat change records, and the per-batch views of the relay clients.

Entries carry a header (log file, offset, commit time, schema, table, event type) and an
array of changed rows with before and after column images. Markers (transaction begin
and end) carry no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.maps import empty_columns, last_wins_map

MARKERS = ["TRANSACTIONBEGIN", "TRANSACTIONEND"]
ROW_EVENTS = ["INSERT", "UPDATE", "DELETE"]
MATCH_ALL = ".*"



def header() -> list[Column]:
    """The record header from entry columns; the event type is lower-cased."""
    return [F.col("logfile_name").alias("logfileName"), F.col("logfile_offset").alias("logfileOffset"),
            F.col("execute_time").alias("executeTime"), F.col("schema_name").alias("schemaName"),
            F.col("table_name").alias("tableName"), F.lower(F.col("event_type")).alias("eventType")]


HEADER_NAMES = ["logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType"]


def is_data_entry() -> Column:
    return ~F.col("entry_type").isin(MARKERS)


def qualified_name() -> Column:
    return F.concat(F.coalesce(F.col("schema_name"), F.lit("")), F.lit("."), F.coalesce(F.col("table_name"), F.lit("")))


def filter_change_entries(entries: DataFrame, tables: str = MATCH_ALL) -> DataFrame:
    """Data entries whose 'schema.table' fully matches the regular expression ``tables``."""
    return entries.filter(is_data_entry() & qualified_name().rlike(f"^(?:{tables})$"))


def row_image(row: Column, event_type: Column) -> Column:
    """The image a change shows: before for deletes, after for inserts and updates."""
    return F.when(F.upper(event_type) == "DELETE", row["before"]).otherwise(row["after"])


def change_records(entries: DataFrame) -> DataFrame:
    """One record per changed row of each data entry (lossless), with its ``row_no``.

    Inserts, updates and deletes give one record per element of ``rows``; other event types
    give one record (row_no 0) with an empty map. Keeps ``batch_id`` and ``entry_seq``.
    """
    data = entries.filter(is_data_entry())
    is_row_event = F.upper(F.col("event_type")).isin(ROW_EVENTS)
    placeholder = F.array(F.struct(F.lit(None).cast(data.schema["rows"].dataType.elementType["before"].dataType)
                                   .alias("before"),
                                   F.lit(None).cast(data.schema["rows"].dataType.elementType["after"].dataType)
                                   .alias("after")))
    rows = F.when(is_row_event, F.coalesce(F.col("rows"), F.array())).otherwise(placeholder)
    exploded = data.select("batch_id", "entry_seq", *header(), is_row_event.alias("_dml"),
                           F.col("event_type").alias("_ev"), F.posexplode(rows).alias("row_no", "_row"))
    columns = F.when(F.col("_dml"), last_wins_map(row_image(F.col("_row"), F.col("_ev")))).otherwise(empty_columns())
    return exploded.select("batch_id", "entry_seq", F.col("row_no").cast("int"), *HEADER_NAMES,
                           columns.alias("columns"))


def change_audit(entries: DataFrame) -> DataFrame:
    """Every column value of every changed row: after (insert), before (delete), both (update)."""
    data = entries.filter(is_data_entry() & F.upper(F.col("event_type")).isin(ROW_EVENTS))
    ev = F.upper(F.col("event_type"))
    rows = data.select("batch_id", "entry_seq", F.col("table_name").alias("tableName"),
                       F.lower(F.col("event_type")).alias("eventType"), ev.alias("_ev"),
                       F.posexplode(F.coalesce(F.col("rows"), F.array())).alias("row_no", "_row"))
    images = F.when(F.col("_ev") == "DELETE", F.array(F.struct(F.lit("before").alias("image"),
                                                               F.col("_row.before").alias("cols")))) \
        .when(F.col("_ev") == "INSERT", F.array(F.struct(F.lit("after").alias("image"),
                                                        F.col("_row.after").alias("cols")))) \
        .otherwise(F.array(F.struct(F.lit("before").alias("image"), F.col("_row.before").alias("cols")),
                           F.struct(F.lit("after").alias("image"), F.col("_row.after").alias("cols"))))
    per_image = rows.select("batch_id", "entry_seq", "row_no", "tableName", "eventType",
                            F.explode(images).alias("_img"))
    cols = per_image.select("batch_id", "entry_seq", "row_no", F.col("_img.image").alias("image"), "tableName",
                            "eventType", F.posexplode(F.coalesce(F.col("_img.cols"), F.array())).alias("pos", "_c"))
    return cols.select("batch_id", "entry_seq", F.col("row_no").cast("int"), "image", F.col("pos").cast("int"),
                       "tableName", "eventType", F.col("_c.name").alias("name"),
                       F.coalesce(F.col("_c.value"), F.lit("")).alias("value"))


def _last_data_entry(entries: DataFrame) -> DataFrame:
    """Per batch, the data entry with the largest entry_seq (an aggregation, combined map-side)."""
    data = entries.filter(is_data_entry())
    last = F.max_by(F.struct(*[F.col(c) for c in data.columns if c != "batch_id"]), "entry_seq")
    return data.groupBy("batch_id").agg(last.alias("e")).select("batch_id", "e.*")


def last_change_per_batch(entries: DataFrame) -> DataFrame:
    """The lossy view of a relay that keeps one record per batch from its last data entry only.

    That entry's rows overwrite one another by column name in row order; event types without
    row images give an empty map. Batches of only markers give no row.
    """
    last = _last_data_entry(entries)
    is_row_event = F.upper(F.col("event_type")).isin(ROW_EVENTS)
    images = F.flatten(F.transform(F.coalesce(F.col("rows"), F.array()),
                                   lambda r: F.coalesce(row_image(r, F.col("event_type")), F.array())))
    columns = F.when(is_row_event, last_wins_map(images)).otherwise(empty_columns())
    return last.select("batch_id", *header(), columns.alias("columns"))


def merged_change_per_batch(entries: DataFrame) -> DataFrame:
    """What the protobuf client emits: the last data entry's header, with columns merged across all
    data entries of the batch (any table) in entry and row order, the last value of a name winning."""
    data = entries.filter(is_data_entry() & F.upper(F.col("event_type")).isin(ROW_EVENTS))
    rows = data.select("batch_id", "entry_seq", "event_type",
                       F.posexplode(F.coalesce(F.col("rows"), F.array())).alias("row_no", "_row"))
    cols = rows.select("batch_id", "entry_seq", "row_no",
                       F.posexplode(F.coalesce(row_image(F.col("_row"), F.col("event_type")), F.array()))
                       .alias("pos", "_c")).filter(F.col("_c.name").isNotNull())
    latest = (cols.groupBy("batch_id", F.col("_c.name").alias("name"))
              .agg(F.max_by(F.coalesce(F.col("_c.value"), F.lit("")), F.struct("entry_seq", "row_no", "pos"))
                   .alias("value")))
    merged = latest.groupBy("batch_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "value")))
                                            .alias("merged"))
    heads = _last_data_entry(entries).select("batch_id", *header())
    out = heads.join(merged, "batch_id", "left")
    return out.select("batch_id", *HEADER_NAMES, F.coalesce(F.col("merged"), empty_columns()).alias("columns"))


def changes_to_json(records: DataFrame, key: tuple[str, ...] = ("batch_id", "entry_seq", "row_no")) -> DataFrame:
    """Each record as a JSON document: six header keys and a ``columns`` object."""
    doc = F.to_json(F.struct(*[F.col(c) for c in HEADER_NAMES], F.col("columns")),
                    {"ignoreNullFields": "false"})
    return records.select(*key, doc.alias("json"))
