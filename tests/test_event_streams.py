"""Event-time streams over small landed files, stopped and restarted, against plain versions of their results."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from clickflow.operators import sessions as S
from clickflow.operators import weblog as W
from clickflow.sources.access_log import ACCESS_LINE_SCHEMA
from clickflow.streaming import events as SE
from clickflow.streaming import logs as SL

LINE = '{g} 10.0.0.1 - - {t} "GET {p} HTTP/1.1" {s} 100 "-" "agent"'
PAGES = ["/a", "/b", "/cart", "/cart?add=1", "/Cart", "/order/pay?oid=1", "/order/pay", "/order/list"]


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up hits: gaps of exactly half an hour and an hour, several hits in one second, lines that arrive a day late."""
    rnd, rows = random.Random(4), []
    for user in range(8):
        at = dt.datetime(2026, 3, 1)
        for i in range(45):
            at += dt.timedelta(seconds=rnd.choice([0, 0, 5, 600, 1800, 1801, 3600, 3601, 50000]))
            late = dt.timedelta(seconds=rnd.choice([1, 300, 90000]))
            rows.append((f"f{user}", i, at + late, LINE.format(g=f"u{user}", t=at, p=rnd.choice(PAGES), s=rnd.choice([200, 200, 200, 404]))))
    return spark.createDataFrame([*rows, *rows[:5], ("bad", 1, dt.datetime(2026, 3, 2), "short line")], ACCESS_LINE_SCHEMA)


@pytest.fixture(scope="module")
def hits(spark, lines):
    return W.weblog_origin(lines, W.excluded_frame(spark, ["/b"]))


def run_in_steps(spark, lines, results, folder):
    """The results of a stream that is restarted for each third of the lines, and how many were there before the end."""
    excluded, cuts = W.excluded_frame(spark, ["/b"]), [dt.datetime(2026, 3, d) for d in (1, 5, 10, 31)]
    for after, until in [*zip(cuts, cuts[1:]), (None, None)]:
        if after:
            lines.where(F.col("received_at").between(after, until - dt.timedelta(microseconds=1))).write.mode("append").parquet(f"{folder}/in")
        else:
            early = spark.read.parquet(f"{folder}/out").count()
            SE.close_input(spark, f"{folder}/in")
        stream = SL.clean_hit_stream(SL.read_line_stream(spark, f"{folder}/in", max_files_per_trigger=3), excluded)[0]
        SE.append_results(results(stream), f"{folder}/out", f"{folder}/cp")
    return [tuple(r) for r in spark.read.parquet(f"{folder}/out").collect()], early


def test_visits_and_hours(spark, lines, hits, scratch):
    got, early = run_in_steps(spark, lines, SE.visit_sessions, f"{scratch}/visits")
    visits = S.click_stream_visit(S.click_pageviews(hits)).select("guid", "inTime", "outTime", "pageVisits")
    assert sorted(got) == sorted(map(tuple, visits.collect())) and 0 < early < len(got)
    got, early = run_in_steps(spark, lines, SE.hourly_hits, f"{scratch}/hours")
    hours = hits.groupBy(F.concat(F.substring("time_local", 1, 13), F.lit(":00:00"))).agg(F.count("*"), F.count("*") * 100)
    assert sorted(got) == sorted(map(tuple, hours.collect())) and 0 < early < len(got)


def test_abandoned_carts(spark, lines, hits, scratch):
    got, early = run_in_steps(spark, lines, SE.abandoned_carts, scratch)
    views, want = S.click_pageviews(hits).orderBy("session", "visit_step").collect(), []
    for session, steps in groupby(views, key=lambda v: v.session):
        steps = list(steps)
        carts = [i for i, v in enumerate(steps) if v.request.startswith("/cart")]
        if carts and not any(v.request.startswith("/order/") for v in steps[carts[-1]:]):
            want.append((session, steps[0].guid, steps[carts[-1]].time_local, steps[-1].time_local, len(steps)))
    assert sorted(got) == sorted(want) and 0 < early < len(got)


def test_carts_meet_payments(spark, lines, hits, scratch):
    got, early = run_in_steps(spark, lines, SE.cart_payments, scratch)
    rows, want = [(r.guid, dt.datetime.fromisoformat(r.time_local), r.request) for r in hits.collect()], set()
    for guid, at, request in rows:
        if request.startswith("/cart"):
            paid = [t for g, t, r in rows if g == guid and r.startswith("/order/pay?") and 0 <= (t - at).total_seconds() <= 3600]
            want.add((guid, str(at), str(min(paid)) if paid else None, int((min(paid) - at).total_seconds()) if paid else None))
    assert len(got) == len(want) and set(got) == want and 0 < early < len(got)
    assert {w[3] for w in want} >= {None, 0, 3600}
