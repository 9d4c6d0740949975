"""Stored daily tables after late lines arrived, and reports on logs without faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.plans import report_jobs as rep
from tests.rows import bag

# Made-up clients and requests.
LINE = '{guid} 10.0.0.1 - - {time} "GET {page} HTTP/1.1" 200 512 "-" "Mozilla/5.0 (X11)"'


@pytest.fixture()
def log(spark, scratch):
    def write(rows):
        lines = [("edge-1", i, dt.datetime.fromisoformat(received), LINE.format(guid=guid, time=time, page=page))
                 for i, (guid, time, page, received) in enumerate(rows, 1)]
        spark.createDataFrame(lines, "source_file string, line_no long, received_at timestamp, value string").write.parquet(f"{scratch}/access_lines.parquet")
        spark.createDataFrame([], "request string, reason string, added_on date").write.parquet(f"{scratch}/excluded_paths.parquet")
        return scratch
    return write


def test_restated_tables_equal_the_full_input(spark, log):
    folder = log([
        ("a", "2026-03-01 10:00:00", "/quiet", "2026-03-01 11:00:00"),
        ("b", "2026-03-01 23:50:00", "/before", "2026-03-02 00:10:00"),
        ("b", "2026-03-02 00:05:00", "/late", "2026-03-04 00:00:00"),
        ("b", "2026-03-02 00:30:00", "/after", "2026-03-02 01:00:00"),
        ("c", "2026-03-03 12:00:00", "/other", "2026-03-03 12:30:00")])
    report = rep.restate_late_days_job(spark, folder, dt.datetime(2026, 3, 3, 13), f"{folder}/restated")
    assert [tuple(r) for r in report.collect()] == [("20260302", 1, 2)]
    rep.restate_late_days_job(spark, folder, dt.datetime(2026, 3, 9), f"{folder}/whole")
    for table in ("weblog_origin", "click_pageviews", "click_stream_visit"):
        one, two = (spark.read.parquet(f"{folder}/{run}/{table}") for run in ("restated", "whole"))
        assert bag(one.collect()) == bag(two.select(*one.columns).collect()), table
    assert spark.read.parquet(f"{folder}/restated/click_stream_visit").where(F.col("dt") == 20260302).count() == 0


def test_page_views_are_made_once_per_state_of_the_log(spark, log, monkeypatch):
    made, click_pageviews = spark.sparkContext.accumulator(0), rep.S.click_pageviews

    def count(guid):
        made.add(1)
        return guid

    counted = F.udf(count, "string").asNondeterministic()
    monkeypatch.setattr(rep.S, "click_pageviews", lambda hits: click_pageviews(hits).withColumn("guid", counted("guid")))
    folder = log([("a", "2026-03-01 10:00:00", "/", "2026-03-01 11:00:00"), ("a", "2026-03-01 10:05:00", "/late", "2026-03-04 00:00:00")])
    rep.restate_late_days_job(spark, folder, dt.datetime(2026, 3, 3), f"{folder}/restated")
    assert made.value == 1 + 2


def test_log_without_rejected_lines(spark, log):
    assert rep.rejected_lines_report_job(spark, log([("a", "2026-03-01 10:00:00", "/", "2026-03-01 11:00:00")])).collect() == []
