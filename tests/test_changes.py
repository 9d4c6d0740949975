"""Change records and the per-batch views on hand-built binlog batches."""

import json

from pyspark.sql import functions as F

from clickflow.operators import change_reports as R
from clickflow.operators import changes as C
from clickflow.schemas import BINLOG_ENTRY_SCHEMA


def img(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def entry(batch, seq, etype="ROWDATA", table="", event=None, rows=None, offset=None, t=1000):
    return (batch, seq, etype, "bin.000001", offset if offset is not None else 100 * (batch * 10 + seq), t,
            "shop", table, event, rows or [])


def batches(spark):
    data = [
        entry(1, 0, "TRANSACTIONBEGIN"),
        entry(1, 1, table="users", event="INSERT", rows=[{"before": [], "after": img(id="1", name="a")}]),
        entry(1, 2, table="orders", event="UPDATE", rows=[{"before": img(id="7", st="N"), "after": img(id="7", st="P")}]),
        entry(1, 3, "TRANSACTIONEND", t=1500),
        entry(2, 0, "TRANSACTIONBEGIN"),
        entry(2, 1, table="users", event="DELETE", rows=[{"before": img(id="1"), "after": []},
                                                         {"before": img(id="2"), "after": []}]),
        entry(2, 2, "TRANSACTIONEND"),
        entry(3, 0, "TRANSACTIONBEGIN"),
        entry(3, 1, "TRANSACTIONEND"),
        entry(4, 0, "TRANSACTIONBEGIN"),
        entry(4, 1, table="users", event="INSERT", rows=[{"before": None, "after": img(id="3", name=None)}]),
        entry(4, 2, table="users", event="ALTER"),
        entry(4, 3, "TRANSACTIONEND"),
    ]
    return spark.createDataFrame(data, BINLOG_ENTRY_SCHEMA)


def test_change_records(spark):
    recs = C.change_records(batches(spark)).orderBy("batch_id", "entry_seq", "row_no").collect()
    got = [(r.batch_id, r.row_no, r.eventType, r.tableName, dict(r.columns)) for r in recs]
    assert got == [(1, 0, "insert", "users", {"id": "1", "name": "a"}), (1, 0, "update", "orders", {"id": "7", "st": "P"}),
                   (2, 0, "delete", "users", {"id": "1"}), (2, 1, "delete", "users", {"id": "2"}),
                   (4, 0, "insert", "users", {"id": "3", "name": ""}), (4, 0, "alter", "users", {})]


def test_repeated_column_keeps_last_value(spark):
    df = spark.createDataFrame([entry(9, 1, table="t", event="INSERT",
                                      rows=[{"before": [], "after": [{"name": "a", "value": "1"},
                                                                     {"name": "a", "value": "2"}]}])],
                               BINLOG_ENTRY_SCHEMA)
    assert dict(C.change_records(df).first().columns) == {"a": "2"}


def test_audit_rows(spark):
    audit = C.change_audit(batches(spark)).filter("batch_id = 1").collect()
    assert len(audit) == 6
    assert sorted((r.image, r.name, r.value) for r in audit if r.eventType == "update") == [
        ("after", "id", "7"), ("after", "st", "P"), ("before", "id", "7"), ("before", "st", "N")]


def test_last_and_merged_per_batch(spark):
    last = {r.batch_id: (r.eventType, r.tableName, dict(r.columns)) for r in C.last_change_per_batch(batches(spark)).collect()}
    merged = {r.batch_id: (r.eventType, r.tableName, dict(r.columns)) for r in C.merged_change_per_batch(batches(spark)).collect()}
    assert last == {1: ("update", "orders", {"id": "7", "st": "P"}), 2: ("delete", "users", {"id": "2"}),
                    4: ("alter", "users", {})}
    assert merged == {1: ("update", "orders", {"id": "7", "name": "a", "st": "P"}), 2: ("delete", "users", {"id": "2"}),
                      4: ("alter", "users", {"id": "3", "name": ""})}


def test_filter_subscription(spark):
    df = batches(spark).union(spark.createDataFrame(
        [(5, 1, "ROWDATA", "b", 1, 1, "shop_audit", "log", "INSERT", [])], BINLOG_ENTRY_SCHEMA))
    assert C.filter_change_entries(df).count() == 6
    assert C.filter_change_entries(df, r"shop\..*").count() == 5


def test_json_documents_parse_back(spark):
    recs = C.change_records(batches(spark))
    for r in C.changes_to_json(recs).collect():
        doc = json.loads(r.json)
        assert set(doc) == {"logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType",
                            "columns"}
        assert isinstance(doc["logfileOffset"], int) and isinstance(doc["columns"], dict)


def test_transaction_sizes(spark):
    tx = {r.begin_offset: (r.data_entries, r.changed_rows, r.tables, r.duration_ms)
          for r in R.transaction_sizes(batches(spark)).collect()}
    assert tx[1000] == (2, 2, 2, 500) and tx[3000] == (0, 0, 0, 0)


def test_loose_documents_keep_their_text(spark):
    from clickflow.operators.change_docs import conform_change_records

    head = '{"logfileName":"b","logfileOffset":"7","executeTime":8,"schemaName":"s","tableName":"t","eventType":"insert","columns":'
    good = head + '{"a":12.50,"b":null,"c":"x \\u00e9","d":{"e":[1.0,true]},"f":""}}'
    bodies = [good, f" {good}\n", good + "]", good + "] junk", good + " junk", good + ',"x":1', json.dumps(good), "[1]", "", None]
    rows = conform_change_records(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")).orderBy("doc_id").collect()
    assert [r.error for r in rows] == [None, None] + ["bad_json"] * 8
    assert rows[0].columns == {"a": "12.50", "b": "null", "c": "x é", "d": '{"e":[1.0,true]}', "f": ""} and rows[0].logfileOffset == 7
