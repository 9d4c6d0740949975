"""Protobuf payloads: fixed bytes in both layouts, round trips, corrupt input."""

import pytest
from pyspark.sql import functions as F
from clickflow.operators.payloads import decode_changes, encode_changes

SHOP_HEX = "0a03622e31100418e8072201732a01743206696e736572743a070a026964120131"
ALT_HEX = "08e8071201731a01742206696e736572742a070a02696412013170047a03622e31"
RECORD_SCHEMA = ("batch_id long, entry_seq long, row_no int, logfileName string, logfileOffset long, "
                 "executeTime long, schemaName string, tableName string, eventType string, "
                 "columns map<string,string>")


def records(spark):
    return spark.createDataFrame([
        (1, 1, 0, "b.1", 4, 1000, "s", "t", "insert", {"id": "1"}),
        (1, 2, 0, "", 0, 0, "", "", "", {}),
        (1, 3, 0, "binlog", 2 ** 40, 1772323421755, "商店", "таблица", "update", {"a": "", "emoji": "🎁" * 300}),
    ], RECORD_SCHEMA)


@pytest.mark.parametrize("layout,hexed", [("shop", SHOP_HEX), ("alt", ALT_HEX)])
def test_fixed_bytes(spark, layout, hexed):
    got = encode_changes(records(spark).filter("entry_seq = 1"), layout).first().payload
    assert bytes(got).hex() == hexed


@pytest.mark.parametrize("layout", ["shop", "alt"])
def test_round_trip(spark, scratch, layout):
    encode_changes(records(spark), layout).withColumnRenamed("payload", "value").write.parquet(scratch + "/p")
    decoded = decode_changes(spark.read.parquet(scratch + "/p"), layout).orderBy("entry_seq").collect()
    src = records(spark).orderBy("entry_seq").collect()
    for d, s in zip(decoded, src):
        assert not d.corrupt
        assert (d.logfileName, d.logfileOffset, d.executeTime, d.schemaName, d.tableName, d.eventType) == \
            (s.logfileName, s.logfileOffset, s.executeTime, s.schemaName, s.tableName, s.eventType)
        assert dict(d.columns) == dict(s.columns)


def test_large_integers_beside_a_corrupt_payload(spark):
    values = [2 ** 63 - 1, -1, 2 ** 53 + 1]
    rows = spark.createDataFrame([(1, i, 0, "b", v, v, "s", "t", "insert", {"id": "1"}) for i, v in enumerate(values)], RECORD_SCHEMA)
    payloads = encode_changes(rows).select("entry_seq", F.col("payload").alias("value"))
    bad = spark.createDataFrame([(9, b"\xff")], "entry_seq long, value binary")
    got = {r.entry_seq: (r.corrupt, r.logfileOffset, r.executeTime) for r in decode_changes(payloads.union(bad).coalesce(1)).collect()}
    assert got == {**{i: (False, v, v) for i, v in enumerate(values)}, 9: (True, None, None)}
