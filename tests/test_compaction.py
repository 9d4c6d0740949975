"""Compaction of a table of many small files: same rows, few files, and filters that skip most of them."""

import datetime as dt
import os
import random
from glob import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickflow.sources.compaction import compact_daily_hits, with_cells
from clickflow.sources.daily_parquet import read_daily_table
from tests.rows import bag


def test_compacted_table(spark, scratch):
    """Hits made up for the test: one client sends a third of them, and ids are of several kinds."""
    rng = random.Random(6)
    guids = ["hot", "-", "é&x"] + ["%032x" % rng.getrandbits(128) for _ in range(400)]
    rows = [(rng.choice(guids) if i % 3 else "hot", str(dt.datetime(2026, 3, 1) + dt.timedelta(seconds=rng.randrange(86_400))), rng.randbytes(20).hex(), "20260301")
            for i in range(40_000)]
    rows += [("a", "2026-03-02 10:00:00", None, "20260302")] * 3
    hits = spark.createDataFrame(rows, "guid string, time_local string, request string, dt string")
    table = f"{scratch}/hits"
    hits.repartition(12).write.partitionBy("dt").parquet(table)
    for _ in range(2):
        compact_daily_hits(spark, table, hits.schema, target_bytes=100_000)
        assert bag(read_daily_table(spark, table, hits.schema).collect()) == bag(rows)
        assert len(glob(f"{table}/dt=20260302/*.parquet")) == 1
        files = [pq.ParquetFile(f) for f in glob(f"{table}/dt=20260301/*.parquet")]
        size = sum(os.path.getsize(f) for f in glob(f"{table}/dt=20260301/*.parquet"))
        assert 10 <= len(files) <= size / 100_000 + 2
        spans = [[(f.read(["guid", "time_local"]).column(c).to_pylist()) for c in (0, 1)] for f in files]
        for column, value in ((0, guids[50]), (0, guids[300]), (1, "2026-03-01 07:30"), (1, "2026-03-01 20:10")):
            touched = sum(min(s[column]) <= value + "~" and max(s[column]) >= value for s in spans)
            assert touched < len(files) / 2


def test_rows_of_a_day_stay_spread_over_tasks(spark):
    """One day that is too large to be broadcast, with half of its hits below the middle of each attribute."""
    day = spark.range(0, 6400, 1, 6).select("id", F.when(F.col("id") >= 0, "20260301").alias("dt"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = with_cells(day, {"up": F.col("id"), "down": -F.col("id")}).select("id", "cell", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len({r.task for r in rows}) == 6 and len(rows) == 6400
    # The highest bits of both ranks lead the cell.
    assert all(r.cell >> 10 == (1 if r.id > 3300 else 2) for r in rows if not 3100 <= r.id <= 3300)
