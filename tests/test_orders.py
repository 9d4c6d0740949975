"""Orders, sales and client features, held against plain Python over the same rows."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from clickflow.operators import classify as M
from clickflow.operators import orders as O
from clickflow.operators import weblog as W
from clickflow.plans import change_jobs, report_jobs, web_jobs

VIEW = "guid string, time_local string, request string, htp_referer string"


def plain_source(referer):
    r = referer.replace('"', "")
    if r in ("", "-"):
        return "direct"
    return re.split(r"[/?]", r.split("://", 1)[1])[0].lower() if "://" in r else "other"


def test_orders_go_to_the_last_outside_site(spark, sf001):
    views = web_jobs.click_pageviews_job(spark, sf001).select("guid", "time_local", "request", "htp_referer").collect()
    paid, touches = {}, defaultdict(set)
    for guid, at, request, referer in views:
        if request.startswith("/order/pay?"):
            oid = next((p[4:] for p in request.split("?", 1)[1].split("&") if p.startswith("oid=") and p[4:]), None)
            if oid:
                paid[guid, oid] = min(at, paid.get((guid, oid), at))
        source = plain_source(referer)
        if source not in ("direct", "other", "shop.example.com"):
            touches[guid].add((at, source))
    want = set()
    for (guid, oid), at in paid.items():
        seen = [t for t in touches[guid] if t[0] <= at]
        last = max((t[0] for t in seen), default=None)
        want.add((guid, oid, at, min((s for t, s in seen if t == last), default="direct"), last))
    got = report_jobs.order_attribution_job(spark, sf001).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_order_attribution_cases(spark):
    # Visits made up for the test.
    rows = [("a", "2026-03-01 10:00:00", "/", '"http://z.example/x"'), ("a", "2026-03-01 10:00:00", "/", '"http://B.example"'),
            ("a", "2026-03-03 09:00:00", "/order/pay?oid=1&oid=2", '"-"'), ("a", "2026-03-03 09:00:00", "/order/pay?x=1&oid=3", '"https://c.example/"'),
            ("a", "2026-03-04 09:00:00", "/order/pay?oid=1", '"https://d.example/"'), ("b", "2026-03-01 10:00:00", "/order/pay?oid=1", '"odd"'),
            ("b", "2026-03-01 11:00:00", "/order/pay?oid=", '"http://own.example/"'), ("b", "2026-03-01 11:00:00", "/order/pay?xoid=7", None)]
    views = spark.createDataFrame(rows, VIEW)
    want = {("a", "1", "2026-03-03 09:00:00", "c.example", "2026-03-03 09:00:00"), ("a", "3", "2026-03-03 09:00:00", "c.example", "2026-03-03 09:00:00"),
            ("b", "1", "2026-03-01 10:00:00", "direct", None)}
    assert {tuple(r) for r in O.order_attribution(views.union(views), "own.example").collect()} == want
    early = views.filter("time_local < '2026-03-03' OR request LIKE '%=2'")
    assert ("a", "1", "2026-03-03 09:00:00", "b.example", "2026-03-01 10:00:00") in {tuple(r) for r in O.order_attribution(early, "own.example").collect()}
    assert O.order_attribution(views.limit(0), "own.example").collect() == []


def test_category_sales(spark, sf0001):
    state = [r for r in change_jobs.apply_changes_snapshot_job(spark, sf0001).collect() if r.schemaName == "shop"]
    category = {str(r.id): r.category or "" for r in spark.read.parquet(f"{sf0001}/goods_dump.parquet").collect()}
    changed = {r[0] for r in change_jobs.load_records(spark, sf0001).filter("schemaName = 'shop' AND tableName = 'goods'").selectExpr("columns['id']").collect()}
    category = {k: v for k, v in category.items() if k not in changed} | {r.id: r.columns["category"] for r in state if r.tableName == "goods"}
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in state:
        if r.tableName == "order_items":
            c = r.columns
            entry = want[c["created_at"][:10].replace("-", "") or None, category.get(c["goods_id"])]
            entry[0] += 1
            if re.fullmatch("[0-9]+", c["qty"]) and re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", c["price"]):
                entry[1] += int(c["qty"])
                entry[2] += int(c["qty"]) * Decimal(c["price"])
    got = {(r.dt, r.category): [r["items"], r.quantity, r.revenue] for r in change_jobs.category_sales_daily_job(spark, sf0001).collect()}
    assert got and got == dict(want)


def test_traffic_features(spark, sf0001):
    parsed = W.flag_validity(W.parse_access_log(web_jobs.load_lines(spark, sf0001), compat_user_agent=False))
    clients = defaultdict(list)
    for r in parsed.filter("reject_reason IS NULL OR reject_reason = 'http_error'").selectExpr(
            "*", "unix_millis(try_to_timestamp(time_local, 'yyyy-MM-dd HH:mm:ss')) AS ts").filter("ts IS NOT NULL").collect():
        clients[r.guid].append(r)
    got = {r.guid: r for r in report_jobs.bot_client_features_job(spark, sf0001).collect()}
    assert got.keys() == clients.keys()
    for guid, lines in clients.items():
        times, n, row = sorted(r.ts for r in lines), len(lines), got[guid]
        gaps = [b - a for a, b in zip(times, times[1:]) if b - a <= 1_800_000]
        assert (row.hits, row.pages) == (n, len({r.request for r in lines}))
        assert row.top_agent_share == pytest.approx(max(Counter(r.http_user_agent for r in lines).values()) / n)
        assert row.no_referer_share == pytest.approx(sum(r.http_referer.replace('"', "") in ("", "-") for r in lines) / n)
        assert row.error_share == pytest.approx(sum(int(r.status) >= 400 for r in lines) / n)
        assert row.mean_gap_ms == (pytest.approx(sum(gaps) / len(gaps)) if gaps else None)


def test_confirmed_labels_replace_reviewed_ones(spark):
    reviewed = spark.createDataFrame([("a", True), ("b", True)], "guid string, is_bot boolean")
    confirmed = spark.createDataFrame([("a", False), ("c", True)], "guid string, is_bot boolean")
    assert {tuple(r) for r in M.best_labels(reviewed, confirmed).collect()} == {("a", False), ("b", True), ("c", True)}
