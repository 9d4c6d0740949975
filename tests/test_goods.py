"""Prices as of a view, views against sales, and reconciliation of two tables, on made-up rows and interval edges."""

import random

from clickflow.operators import goods as G
from clickflow.operators.asof import as_of
from clickflow.operators.reconcile import reconcile

CHANGE = "id string, executeTime long, eventType string, columns map<string,string>, logfileName string, logfileOffset long, row_no int"
SECOND = 1_772_323_200_000  # 2026-03-01 00:00:00


def test_as_of_equals_plain_search(spark):
    rng = random.Random(3)
    facts = {(rng.randint(0, 3), rng.randint(-50, 200)): i for i in range(60)}
    points = [(rng.randint(0, 4), rng.randint(-60, 260)) for _ in range(400)] + [(None, 5)]
    rows = spark.createDataFrame([(k, at, (n,)) for (k, at), n in facts.items()], "key int, at long, fact struct<n: int>")
    asked = spark.createDataFrame(points, "key int, at long")
    for bucket in (1, 7, 1000):
        got = {(r.key, r["at"]): r.fact and r.fact.n for r in as_of(asked, rows, ["key"], "at", bucket).collect()}
        want = {}
        for key, at in points:
            earlier = [a for k, a in facts if k == key and a <= at]
            want[key, at] = facts[key, max(earlier)] if earlier else None
        assert {k: v for k, v in want.items() if k[0] is not None} == got


def test_prices_at_interval_edges(spark):
    def change(good, at, event, price, offset):
        return good, SECOND + at, event, {"id": good, **({} if price is None else {"price": price})}, "bin.1", offset, 0

    changes = [change("1", 5000, "update", "2.00", 10), change("1", 5000, "update", "2.50", 11), change("1", 5000, "update", "2.50", 11),
               change("1", 8001, "delete", "2.50", 12), change("1", 20_000, "insert", None, 13), change("7", 5000, "insert", "9", 14)]
    seconds = {"1": [4, 5, 8, 9, 20, 21], "2": [0], "3": [0], "7": [4, 5], "07": [5]}
    views = [("u", f"2026-03-01 00:00:{s:02d}", f"/goods/{g}.html", "x") for g, at in seconds.items() for s in at]
    views += [views[0], ("u", "2026-03-01 00:00:00", "/goods/2.html?a=/b", "x"), ("u", "2026-03-01 00:00:00", "/goods/2.htm", "x"),
              ("u", "2026-03-01 00:00:00", "/goods/2.html/", "x"), ("u", "2026-03-01 00:00:00", "/Goods/2.html", "x"), ("u", "2026-03-01 00:00:00", "/goods/².html", "x")]
    seen = G.goods_views(spark.createDataFrame(views, "guid string, time_local string, request string, price string"))
    dump = spark.createDataFrame([(1, "1.00"), (2, None)], "id long, price string")
    got = [(r.goods_id, int(r.time_local[-2:]), r.price, r.since_ms and r.since_ms - SECOND)
           for r in G.price_at_view(seen, spark.createDataFrame(changes, CHANGE), dump, bucket_ms=3000).collect()]
    want = [("1", 4, "1.00", None), ("1", 4, "1.00", None), ("1", 5, "2.50", 5000), ("1", 8, "2.50", 5000), ("1", 9, None, 8001), ("1", 20, "", 20_000),
            ("1", 21, "", 20_000), ("2", 0, "", None), ("2", 0, "", None), ("3", 0, None, None), ("7", 4, None, None), ("7", 5, "9", 5000), ("07", 5, None, None)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_views_without_sales_and_sales_without_views(spark):
    views = spark.createDataFrame([("u", "2026-03-01 10:00:00", "1"), ("u", "2026-03-01 11:00:00", "1"), ("v", "2026-03-01 11:00:00", "1")],
                                  "guid string, time_local string, goods_id string")
    sales = spark.createDataFrame([("20260301", "1", 2, 3, 4), ("20260302", "1", 1, None, None), (None, None, 1, 5, 6)],
                                  "dt string, good string, items long, quantity long, revenue long")
    got = {tuple(r) for r in G.views_and_sales(views, sales).collect()}
    assert got == {("20260301", "1", 3, 2, 2, 3, 4), ("20260302", "1", 0, 0, 1, 0, 0), (None, "", 0, 0, 1, 5, 6)}


def test_reconciled_tables(spark):
    rng = random.Random(8)
    old = {i: [rng.choice(["x", "", None, "5.0"]), str(i)] for i in range(3000)}
    new = {i: list(v) for i, v in old.items() if i % 701}
    new.update({i: ["x", "y"] for i in range(5000, 5004)})
    for i in (1, 2, 3, 2999):
        new[i] = ["5.00", str(i)] if i % 2 else ["z", "z"]
    old[4], new[4] = [None, "4"], ["", "4"]

    def table(rows):
        return spark.createDataFrame([(i, *v) for i, v in rows.items()], "id long, a string, b string").repartition(3)

    want = {(str(i), "deleted", ()) for i in set(old) - set(new)} | {(str(i), "inserted", ()) for i in set(new) - set(old)}
    for i in set(old) & set(new):
        differing = tuple(c for c, x, y in zip("ab", old[i], new[i]) if (x or "") != (y or ""))
        want |= {(str(i), "changed", differing)} if differing else set()
    for levels in (1, 2, 3):
        got = [(r.id, r.change, tuple(r.changed_columns)) for r in reconcile(table(old), table(new), "id", ["a", "b"], levels).collect()]
        assert len(got) == len(want) > 10 and set(got) == want
    assert reconcile(table(old), table(old), "id", ["a", "b"]).collect() == []
    assert reconcile(table(old), table(old).limit(0), "id", ["b", "a"]).count() == 3000
