"""Sessions, steps and dwell times on hand-built hits; the bucketed path against a plain window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.operators import fragments as K
from clickflow.operators import sessions as S

COLS = "valid boolean, remote_addr string, remote_user string, time_local string, request string, status string, " \
       "body_bytes_sent string, http_referer string, http_user_agent string, guid string"


def hits(spark, rows):
    return spark.createDataFrame([(True, "1.1.1.1", "-", t, r, "200", "10", '"-"', '"-""ua"', g) for g, t, r in rows],
                                 COLS)


EDGE = [("u1", "2019-11-01 10:00:00", "/a"), ("u1", "2019-11-01 10:00:00", "/b"),
        ("u1", "2019-11-01 10:29:59", "/c"), ("u1", "2019-11-01 10:59:59", "/d"),
        ("u1", "2019-11-01 11:30:00", "/e"), ("u&2", "2019-11-01 10:00:01", "/a")]


def views(df, **kw):
    return {(r.guid, r.request): (r.session, r.visit_step, r.page_staylong)
            for r in S.click_pageviews(df, **kw).collect()}


@pytest.mark.parametrize("bucket_s", [60, 600, 3600, 86400])
def test_inclusive_rule(spark, bucket_s):
    v = views(hits(spark, EDGE), bucket_s=bucket_s)
    a = v[("u1", "/a")][0]
    assert [v[("u1", p)][1:] for p in "/a /b /c /d".split()] == [(1, 0), (2, 1799000), (3, 1800000), (4, 60000)]
    assert all(v[("u1", p)][0] == a for p in "/a /b /c /d".split())
    assert v[("u1", "/e")][1:] == (1, 60000) and v[("u1", "/e")][0] != a
    assert v[("u&2", "/a")][1:] == (1, 60000)


@pytest.mark.parametrize("bucket_s", [60, 3600])
def test_strict_rule(spark, bucket_s):
    v = views(hits(spark, EDGE), inclusive=False, bucket_s=bucket_s)
    assert [v[("u1", p)][1:] for p in "/a /b /c".split()] == [(1, 0), (2, 1799000), (3, 60000)]
    assert v[("u1", "/d")][1] == 1 and v[("u1", "/d")][0] != v[("u1", "/c")][0]


def test_session_id_is_md5_of_guid_and_start(spark):
    import hashlib
    v = views(hits(spark, EDGE))
    assert v[("u1", "/a")][0] == hashlib.md5(b"u1&2019-11-01 10:00:00").hexdigest()


def test_visit_summary(spark):
    visits = S.click_stream_visit(S.click_pageviews(hits(spark, EDGE))).collect()
    a = [v for v in visits if v.guid == "u1" and v.inPage == "/a"][0]
    assert (a.inTime, a.outTime, a.outPage, a.pageVisits) == ("2019-11-01 10:00:00", "2019-11-01 10:59:59", "/d", 4)


def test_hundred_hits_ten_minutes_apart(spark):
    import datetime as dt
    t0 = dt.datetime(2019, 11, 1)
    rows = [("u", (t0 + dt.timedelta(minutes=10 * i)).strftime("%Y-%m-%d %H:%M:%S"), f"/{i}") for i in range(100)]
    got = S.click_pageviews(hits(spark, rows), bucket_s=600).orderBy("visit_step").collect()
    assert [r.visit_step for r in got] == list(range(1, 101))
    assert len({r.session for r in got}) == 1 and got[-1].page_staylong == 60000


def test_empty_and_identical_rows(spark):
    assert S.click_pageviews(hits(spark, [])).count() == 0
    same = [("u", "2019-11-01 23:59:59", "/x")] * 3 + [("u", "2019-11-02 00:10:00", "/y")]
    got = S.click_pageviews(hits(spark, same)).orderBy("visit_step").collect()
    assert [r.visit_step for r in got] == [1, 2, 3, 4] and [r.page_staylong for r in got] == [0, 0, 601000, 60000]
    assert len({r.session for r in got}) == 1


def plain_pageviews(df, gap_ms=1_800_000, inclusive=True):
    """Brute-force reference: one window over each whole guid."""
    w = Window.partitionBy("guid").orderBy("ts_ms", *K.TIE_BREAK)
    t = K.with_bucket(df).withColumn("rn", F.row_number().over(w))
    gap = F.col("ts_ms") - F.lag("ts_ms").over(w)
    cont = (gap <= gap_ms) if inclusive else (gap < gap_ms)
    t = t.withColumn("new", gap.isNull() | ~cont)
    t = t.withColumn("sn", F.sum(F.col("new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s = Window.partitionBy("guid", "sn").orderBy("rn")
    nxt = F.lead("ts_ms").over(s) - F.col("ts_ms")
    return t.select("guid", "time_local", "request", F.row_number().over(s).alias("visit_step"),
                    F.coalesce(nxt, F.lit(60000)).alias("page_staylong"),
                    F.md5(F.concat("guid", F.lit("&"), F.first("time_local").over(s))).alias("session"))


@pytest.mark.parametrize("inclusive", [True, False])
def test_bucketed_equals_plain_for_random_input(spark, inclusive):
    rnd = random.Random(7)
    import datetime as dt
    rows = []
    for g in ["hot", "a", "b", "-", "x&y"]:
        t = dt.datetime(2019, 11, 1)
        for _ in range(300 if g == "hot" else 40):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 30, 600, 1799, 1800, 1801, 3600, 7200]))
            rows.append((g, t.strftime("%Y-%m-%d %H:%M:%S"), rnd.choice(["/a", "/b", "/c"])))
    rnd.shuffle(rows)
    df = hits(spark, rows)
    ref = sorted(tuple(r) for r in plain_pageviews(df, inclusive=inclusive).select(
        "session", "visit_step", "page_staylong", "guid", "time_local", "request").collect())
    for bucket_s in (1, 60, 1800, 3600, 86400 * 3):
        got = sorted(tuple(r) for r in S.click_pageviews(df, inclusive=inclusive, bucket_s=bucket_s).select(
            "session", "visit_step", "page_staylong", "guid", "time_local", "request").collect())
        assert got == ref, bucket_s


def test_gaps_and_sequence(spark):
    got = {(r.guid, r.seq): (r.gap_prev_ms, r.gap_next_ms) for r in S.hit_gaps(hits(spark, EDGE), bucket_s=60).collect()}
    assert got[("u1", 1)] == (None, 0) and got[("u1", 3)] == (1799000, 1800000) and got[("u1", 5)] == (1801000, None)


def test_range_sort_layout(spark):
    rows = [("hot", f"2019-11-01 {h:02d}:{m:02d}:00", "/a") for h in range(24) for m in range(60)]
    rows += [(f"u{i}", "2019-11-01 10:00:00", "/b") for i in range(200)]
    rows += [("hot", f"2019-11-01 {h:02d}:30:00", f"/tie{i}") for h in range(24) for i in range(3)]
    laid = K.range_sort_hits(hits(spark, rows), partitions=10).collect()
    parts = {}
    for r in laid:
        parts.setdefault(r.part, []).append((r.guid, r.ts_ms))
    assert len(parts) > 3
    order = sorted(parts)
    for a, b in zip(order, order[1:]):
        assert max(parts[a]) < min(parts[b])
    mean = len(laid) / 10
    assert max(len(v) for v in parts.values()) <= 2 * mean + 1


def test_visit_windows_use_guid_and_bucket(spark):
    plan = S.click_pageviews(hits(spark, EDGE))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "hashpartitioning(guid" in plan


def test_page_views_shuffle_hits_once(spark, tmp_path):
    hits(spark, EDGE).write.parquet(str(tmp_path / "hits"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        views = S.click_pageviews(spark.read.parquet(str(tmp_path / "hits")))
        views.collect()
        plan = views._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
