"""Dashboard summaries: exact hits, visitors within the stated error, and hours without traffic."""

import os

import pytest

from clickflow.operators import dashboards as B
from clickflow.plans import dashboard_jobs as J
from tests.rows import assert_same, duck


def within_error(got, data_dir, sql, keys):
    """Hits are exact; visitors are exact below 100 and within 5 % of the exact count otherwise."""
    exact = {row[:keys]: row[keys:] for row in duck(data_dir).execute(sql).fetchall()}
    rows = {tuple(r)[:keys]: tuple(r)[keys:] for r in got.collect()}
    assert rows.keys() == exact.keys()
    for key, (hits, visitors) in exact.items():
        assert rows[key][0] == hits and abs(rows[key][1] - visitors) <= (0.05 * visitors if visitors >= 100 else 0), key


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_match_exact_statements(spark, data_root, name):
    data = os.path.join(data_root, name)
    within_error(J.traffic_cube_job(spark, data), data, J.TRAFFIC_CUBE_SQL, 3)
    within_error(J.rolling_weekly_visitors_job(spark, data), data, J.ROLLING_WEEKLY_VISITORS_SQL, 1)
    assert_same(J.hourly_traffic_anomalies_job(spark, data), duck(data), J.HOURLY_TRAFFIC_ANOMALIES_SQL)


def test_windows_reach_over_days_without_hits(spark):
    hits = spark.createDataFrame([("a", "2026-02-27 10:00:00"), ("b", "2026-02-27 10:00:00"), ("a", "2026-03-02 10:00:00"), ("c", "2026-03-12 10:00:00")],
                                 "guid string, time_local string")
    got = {tuple(r) for r in B.rolling_visitors(B.daily_visitors(hits), days=5).collect()}
    assert got == {("20260227", 2, 2), ("20260228", 2, 2), ("20260301", 2, 2), ("20260302", 3, 2), ("20260303", 3, 2), ("20260304", 1, 1),
                   ("20260305", 1, 1), ("20260306", 1, 1), ("20260312", 1, 1)}


def test_silent_hours_count_as_zero(spark):
    hits = spark.createDataFrame([("2026-03-01 10:05:00",)] * 4 + [("2026-03-03 10:00:00",)] * 2 + [("2026-03-03 12:59:59",)], "time_local string")
    got = {r.hour_key: tuple(r)[1:] for r in B.hourly_anomalies(hits).collect()}
    assert got == {"2026030110": (4, 0, None, None, None), "2026030210": (0, 1, 4.0, 0.0, -2.0),
                   "2026030310": (2, 2, 2.0, 2.0, 0.0), "2026030312": (1, 2, 0.0, 0.0, 1.0)}
    assert B.hourly_anomalies(hits.limit(0)).collect() == []
