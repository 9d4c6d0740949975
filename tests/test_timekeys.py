"""Time parsing and keys."""

import datetime as dt

import pytest

from clickflow.operators import timekeys as D


@pytest.mark.parametrize("text,expected", [
    ("01/Nov/2018:06:53:30", "2018-11-01 06:53:30"),
    ("07/Sep/2019:00:07:39 +0800", "2019-09-06 16:07:39"),
    ("07/Sep/2019:00:07:39 -0130", "2019-09-07 01:37:39"),
    ("[07/Sep/2019:00:07:39 +0800]", None),
    ("31/Feb/2019:00:07:39", None),
    ("07/sep/2019:00:07:39", None),
    ("07/Sep/2019:00:07:39 +0800 x", None),
    ("garbage", None),
    ("", None),
    (None, None),
])
def test_normalize_log_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "time_local string")
    assert D.normalize_log_time(df).first().log_time == expected


def test_time_keys_and_epoch(spark):
    df = spark.createDataFrame([("2019-11-01 06:53:30",)], "time_local string")
    r = D.add_epoch_millis(D.add_time_keys(df)).first()
    assert (r.date, r.day_key, r.minute_key, r.month, r.hour, r.clf) == (
        "2019-11-01", "20191101", "201911010653", "2019-11", "06", "01/Nov/2019:06:53:30")
    assert (r.epoch_ms, r.day_start_ms) == (1572591210000, 1572566400000)


def test_one_hour_difference(spark):
    from clickflow.functions import logline as L
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2019-12-12 15:45:00", "2019-12-12 16:45:00")], "a string, b string")
    assert df.select(L.hit_epoch_ms(F.col("b")) - L.hit_epoch_ms(F.col("a"))).first()[0] == 3_600_000


def test_select_run_day_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([("x", "20200229"), ("y", "20200301"), ("z", "20200228")], "v string, dt string")
    df.write.partitionBy("dt").parquet(f"{scratch}/t")
    from pyspark.sql import types as T
    from clickflow.sources.daily_parquet import read_daily_table
    table = read_daily_table(spark, f"{scratch}/t", T.StructType([T.StructField("v", T.StringType())]))
    picked = D.select_run_day(table, dt.date(2020, 3, 1), -1)
    assert [r.v for r in picked.collect()] == ["x"]
    assert "PartitionFilters: [isnotnull(dt" in picked._jdf.queryExecution().executedPlan().toString()
