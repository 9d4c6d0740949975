"""Day tables, text export, landing reruns and JSON typing."""

import json
import os
from glob import glob

from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.change_docs import conform_change_records
from clickflow.operators.landing import land_change_records
from clickflow.sources.daily_parquet import read_daily_table, write_daily_partition
from clickflow.sources.text_export import export_pageviews_text, read_pageviews_text


def test_daily_partition_replaces_only_given_days(spark, scratch):
    df = spark.createDataFrame([("a", "20200101"), ("b", "20200101"), ("c", "20200102")], "v string, dt string")
    write_daily_partition(df, scratch)
    write_daily_partition(spark.createDataFrame([("z", "20200101")], "v string, dt string"), scratch)
    write_daily_partition(df.limit(0), scratch, days=["20200102"])
    back = read_daily_table(spark, scratch, T.StructType([T.StructField("v", T.StringType())]))
    assert sorted(tuple(r) for r in back.collect()) == [("z", "20200101")]
    assert dict(back.dtypes)["dt"] == "string"


def test_days_are_written_once_and_in_few_files(spark, scratch):
    """Each row of the input leaves a mark when it is computed."""
    def mark(rows):
        for batch in rows:
            for v in batch["v"]:
                with open(f"{scratch}/{v}", "a") as file:
                    file.write("x")
            yield batch

    rows = spark.createDataFrame([(str(i), f"2020010{i % 3}") for i in range(30)], "v string, dt string").repartition(4)
    given = rows.mapInPandas(mark, rows.schema)
    assert write_daily_partition(given, f"{scratch}/t", days=["20200101", "20200107"]) == ["20200101", "20200107"]
    assert all(os.path.getsize(f"{scratch}/{i}") == 1 for i in range(30))
    back = spark.read.parquet(f"{scratch}/t")
    assert back.count() == 30 and all(len(list(glob(f"{scratch}/t/dt=2020010{i}/*.parquet"))) == 1 for i in range(3))
    write_daily_partition(rows.where("dt = '20200100'"), f"{scratch}/t", days=["20200100", "20200101"])
    assert {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/t").groupBy("dt").count().collect()} == {20200100: 10, 20200102: 10}


def test_single_quotes_are_no_json(spark):
    record = '{"logfileName":"b","logfileOffset":1,"executeTime":2,"schemaName":"s","tableName":"t","eventType":"insert","columns":{"id":"it\'s"}}'
    bodies = ["{'a':1}", record.replace("'", "").replace('"', "'"), '{"a":\'1\'}', record]
    got = conform_change_records(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string")).orderBy("doc_id").collect()
    assert [r.error for r in got] == ["bad_json"] * 3 + [None] and got[3]["columns"] == {"id": "it's"}


def test_text_export_round_trip(spark, scratch):
    cols = ("session string, remote_addr string, time_local string, request string, visit_step int, "
            "page_staylong bigint, htp_referer string, http_user_agent string, body_bytes_send string, "
            "status string, guid string")
    rows = [("s1", "1.1.1.1", "2019-11-01 10:00:00", "/a,b", 1, 0, '"-"', '"x, y"', "5", "200", "u,1")]
    df = spark.createDataFrame(rows, cols)
    export_pageviews_text(df, scratch + "/t")
    line = spark.read.text(scratch + "/t").first().value
    assert line.startswith("(true\u00011.1.1.1\u0001\u00012019-11-01 10:00:00\u0001/a,b") and line.endswith(",s1,1,0)")
    assert [tuple(r) for r in read_pageviews_text(spark, scratch + "/t").collect()] == rows


def test_landing_rerun_keeps_one_row_per_position(spark, scratch):
    schema = ("batch_id long, logfileName string, logfileOffset long, row_no int, executeTime long, "
              "schemaName string, tableName string, eventType string, columns map<string,string>")
    rec = [(5, "b", 1, 0, 0, "s", "t", "insert", {"id": "1"}), (2, "b", 1, 0, 0, "s", "t", "insert", {"id": "1"}),
           (2, "b", 2, 0, 86_400_000, "s", "t", "delete", {"id": "1"})]
    df = spark.createDataFrame(rec, schema)
    land_change_records(spark, df, scratch + "/t", scratch + "/s1", table_exists=False)
    land_change_records(spark, df.filter("logfileOffset = 1"), scratch + "/t", scratch + "/s2", table_exists=True)
    back = spark.read.parquet(scratch + "/t").collect()
    assert sorted((r.logfileOffset, r.batch_id, str(r.dt)) for r in back) == [(1, 2, "19700101"), (2, 2, "19700102")]


def brute_force_error(body):
    try:
        doc = json.loads(body.strip()) if body.strip() else None
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    for k in ("logfileName", "logfileOffset", "executeTime", "schemaName", "tableName", "eventType"):
        if doc.get(k) is None:
            return "missing_field"
    import re
    for k in ("logfileOffset", "executeTime"):
        text = doc[k] if isinstance(doc[k], str) else json.dumps(doc[k])
        if not re.fullmatch(r"[+-]?[0-9]+", text) or not -2 ** 63 <= int(text) < 2 ** 63:
            return "bad_number"
    return None


def test_conform_against_brute_force(spark, sf001):
    docs = spark.read.parquet(sf001 + "/change_docs.parquet")
    got = {r.doc_id: r.error for r in conform_change_records(docs).collect()}
    for r in docs.collect():
        assert got[r.doc_id] == brute_force_error(r.body), r.body


def test_conform_odd_documents(spark):
    # Made-up change documents with the faults seen in landed change feeds.
    bodies = ['{"logfileName":"b","logfileOffset":"7","executeTime":1,"schemaName":"s","tableName":"t",'
              '"eventType":"INSERT","columns":{"a":1,"b":null,"a":"x"}}',
              '{"logfileName":"b"} trailing', "  ", '[{"a":1}]', '{"logfileName":"b","logfileOffset":1.5e12,'
              '"executeTime":1,"schemaName":"s","tableName":"t","eventType":"x"}']
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    r = {x.doc_id: x for x in conform_change_records(df).collect()}
    assert r[0].error is None and r[0].logfileOffset == 7 and r[0].eventType == "INSERT"
    assert dict(r[0].columns)["a"] == "x"
    assert [r[i].error for i in (1, 2, 3, 4)] == ["bad_json", "bad_json", "bad_json", "bad_number"]
