"""Text logs: line numbers over file blocks, and loads of a folder that grows."""

import os
from pathlib import Path

from clickflow.operators import fragments as K
from clickflow.operators import weblog as W
from clickflow.plans.log_loads import load_new_logs
from clickflow.sources.text_logs import read_text_log_stream, read_text_logs


def line(guid, at, page="/a"):
    return f'{guid} 192.0.2.1 - - {at} "GET {page} HTTP/1.1" 200 5 "-" "agent"'


def test_lines_are_numbered_over_blocks(spark, scratch):
    texts = {"a b.log": [f"line {i} " + "x" * (i % 7) for i in range(500)], "b.log": ["", "one", "", "two"]}
    Path(scratch, "a b.log").write_bytes("\n".join(texts["a b.log"]).encode())
    Path(scratch, "b.log").write_bytes(b"\r\none\r\rtwo\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_text_logs(spark, scratch)
        assert lines.rdd.getNumPartitions() > 1
        got = {(r.source_file.rsplit("/", 1)[1].replace("%20", " "), r.line_no, r.value) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(f, i, v) for f, values in texts.items() for i, v in enumerate(values, 1)}


def test_text_log_stream(spark, scratch):
    os.mkdir(f"{scratch}/in")
    Path(scratch, "in", "a.log").write_text("one\ntwo\n")
    query = (read_text_log_stream(spark, f"{scratch}/in").writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert {r.value for r in rows} == {"one", "two"} and all(r.received_at and r.line_no is None for r in rows)


def test_loads_rebuild_changed_visits_and_leave_other_days(spark, scratch):
    # Visits made up for the test: late lines join two visits over midnight, and move the start of another.
    runs = [[line("a", "2026-03-01 10:00:00"), line("b", "2026-03-02 23:40:00"), line("b", "2026-03-03 00:20:00"),
             line("c", "2026-03-03 12:10:00"), "", "junk"],
            [line("b", "2026-03-03 00:00:00"), line("c", "2026-03-03 12:00:00"), line("c", "2026-03-04 12:00:00")]]
    folder, target = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(folder)
    for i, lines in enumerate(runs, 1):
        untouched = {f: f.stat().st_mtime_ns for f in Path(target).glob("click_*/dt=20260301/*.parquet")}
        Path(folder, f"{i}.log").write_text("\n".join(lines) + "\n")
        record = load_new_logs(spark, folder, target, W.excluded_frame(spark)).collect()
    assert {(r.source_file[-5:], r.run, r["lines"], r.hits) for r in record} == {("1.log", 1, 6, 4), ("2.log", 2, 3, 3)}
    assert untouched and all(f.stat().st_mtime_ns == t for f, t in untouched.items())
    visits = spark.read.parquet(f"{target}/click_stream_visit").select("guid", "inTime", "outTime", "pageVisits").collect()
    assert sorted(tuple(r) for r in visits) == [
        ("a", "2026-03-01 10:00:00", "2026-03-01 10:00:00", 1), ("b", "2026-03-02 23:40:00", "2026-03-03 00:20:00", 3),
        ("c", "2026-03-03 12:00:00", "2026-03-03 12:10:00", 2), ("c", "2026-03-04 12:00:00", "2026-03-04 12:00:00", 1)]
    views = spark.read.parquet(f"{target}/click_pageviews").select("guid", "time_local", "visit_step").collect()
    assert sorted((r.guid, r.time_local[8:16], r.visit_step) for r in views) == [
        ("a", "01 10:00", 1), ("b", "02 23:40", 1), ("b", "03 00:00", 2), ("b", "03 00:20", 3),
        ("c", "03 12:00", 1), ("c", "03 12:10", 2), ("c", "04 12:00", 1)]
    before = sorted((str(f), f.stat().st_mtime_ns) for f in Path(target).rglob("*"))
    load_new_logs(spark, folder, target, W.excluded_frame(spark))
    assert before == sorted((str(f), f.stat().st_mtime_ns) for f in Path(target).rglob("*"))


def test_hits_with_a_further_column_are_shuffled_once(spark):
    columns = ["guid", "time_local", *K.TIE_BREAK]
    hits = spark.createDataFrame([(*["2026-03-01 10:00:00"] * len(columns), 1)], ", ".join(f"{c} string" for c in columns) + ", run int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = K.stitched_hits(hits, ties=[*K.TIE_BREAK, "run"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan
