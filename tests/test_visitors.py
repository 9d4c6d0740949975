"""Searches, visit durations and returning visitors, held against plain Python over the same page views."""

from collections import defaultdict
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from clickflow.operators import fragments as K
from clickflow.operators import payloads as P
from clickflow.operators import visitors as V
from clickflow.plans import change_jobs, web_jobs


def plain_term(request):
    values = [p[3:] for p in request.split("?", 1)[1].split("&") if p.startswith("kw=")]
    try:
        text = unquote_to_bytes(values[0].replace("+", " ")).decode() if values else ""
    except UnicodeDecodeError:
        text = values[0]
    return text.strip(" ").lower()


def test_search_terms(spark, sf0001):
    hits = web_jobs.load_hits(spark, sf0001)
    views = defaultdict(list)
    for r in K.click_pageviews_skew_safe(hits, inclusive=True).collect():
        views[r.session].append((r.visit_step, r.request))
    want = defaultdict(lambda: [0, set(), 0])
    for session, steps in views.items():
        open_ = None
        for _, request in sorted(steps):
            if request.startswith("/search?"):
                open_ = plain_term(request)
                if open_:
                    want[open_][0] += 1
                    want[open_][1].add(session)
            elif request.startswith("/goods/") and open_ is not None:
                want[open_][2] += bool(open_)
                open_ = None
    want.pop("", None)
    got = {r.term: (r.searches, r.visits, r.clicked) for r in V.search_terms_report(K.stitched_hits(hits, 60, inclusive=True)).collect()}
    assert got and got == {t: (n, len(s), c) for t, (n, s, c) in want.items()}


def test_search_term_values(spark):
    cases = {"/search?kw=caf%C3%A9+Grinder": "café grinder", "/search?p=1&kw=+A%2": "+a%2", "/search?kw=%FFa+b": "%ffa+b", "/search?xkw=1": "",
             "/search?kw=%EF%BF%BD": "�", "/search?kw=a&kw=b": "a", "/search?kw=": "", "/search?kw=%+1": "%+1"}
    rows = spark.createDataFrame([(r,) for r in cases], "request string").select("request", V.search_term(F.col("request")).alias("term"))
    assert {r.request: r.term for r in rows.collect()} == cases


def test_retention_counts_every_day(spark):
    seen = [("a", 1), ("a", 1), ("a", 4), ("b", 1), ("b", 2), ("c", 2)]
    hits = spark.createDataFrame([(g, f"2026-03-0{d} 10:00:00") for g, d in seen], "guid string, time_local string")
    got = {(r.cohort_dt[-1], r.day_no): (r.visitors, r.returned, r.share) for r in V.retention_cohorts(hits).collect()}
    assert got == {("1", 0): (2, 2, 1.0), ("1", 1): (2, 1, 0.5), ("1", 2): (2, 0, 0.0), ("1", 3): (2, 1, 0.5),
                   ("2", 0): (1, 1, 1.0), ("2", 1): (1, 0, 0.0), ("2", 2): (1, 0, 0.0)}
    assert V.retention_cohorts(hits.limit(0)).collect() == []


def test_duration_quantiles_are_near_their_rank(spark):
    rows = [("/a", "2026-03-01 10:00:00", f"2026-03-01 10:{i // 60:02}:{i % 60:02}") for i in range(1000)] + [("/b", "2026-03-01 10:00:00", "2026-03-01 10:00:00")]
    got = {r.inPage: r for r in V.session_length_quantiles(spark.createDataFrame(rows, "inPage string, inTime string, outTime string")).collect()}
    assert got["/a"].visits == 1000 and got["/b"][2:] == (1, 0, 0, 0)
    assert all(abs(got["/a"][n] / 1000 - q) <= 10 for n, q in (("p50_ms", 500), ("p90_ms", 900), ("p99_ms", 990)))


def test_dead_letters_are_corrupt_in_both_layouts(spark, sf0001):
    key = ["kafka_partition", "kafka_offset"]
    messages = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    bad = [{tuple(r) for r in P.decode_changes(messages, layout).filter("corrupt").select(key).collect()} for layout in ("shop", "alt")]
    dead = change_jobs.dead_letter_payloads_job(spark, sf0001).collect()
    assert {(r.kafka_partition, r.kafka_offset) for r in dead} == bad[0] & bad[1]
    assert all(len(r.first_bytes) == 2 * min(r.size_bytes, 16) and r.size_bytes for r in dead)
