"""Dashboard jobs over the web-log tables of a data folder, with statements of their exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import dashboards as B
from clickflow.operators import weblog as W
from clickflow.plans.web_jobs import load_hits, load_lines
from clickflow.plans.web_sql import HITS_CTES
from clickflow.session import run_dir
from clickflow.sources.daily_parquet import read_daily_table, write_daily_partition


def traffic_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic by day, status class and referring site, with every subtotal."""
    return B.traffic_cube(W.parse_access_log(load_lines(spark, data_dir)))


def rolling_weekly_visitors_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Visitors of the last seven days for every day; the daily summaries are kept at ``table``, or in a new folder."""
    table = table or run_dir(spark, "daily_visitors")
    summaries = B.daily_visitors(load_hits(spark, data_dir))
    write_daily_partition(summaries, table)
    return B.rolling_visitors(read_daily_table(spark, table, summaries.schema))


def hourly_traffic_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's hits against the same hour of the seven days before."""
    return B.hourly_anomalies(load_hits(spark, data_dir))


# Visitors are counted exactly here, and estimated by the jobs.
TRAFFIC_CUBE_SQL = "WITH " + HITS_CTES + r""", lines AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, CAST(floor(CAST(status AS INTEGER) / 100) AS INTEGER) AS status_class,
         replace(http_referer, '"', '') AS r, guid
  FROM flagged WHERE token_count >= 12 AND regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS INTEGER) IS NOT NULL
    AND regexp_full_match(time_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_STRPTIME(time_local, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), sites AS (
  SELECT *, CASE WHEN r IS NULL OR r IN ('-', '') THEN 'direct' WHEN contains(r, '://') THEN lower(regexp_extract(r, '://([^/?]*)', 1))
                 ELSE 'other' END AS site FROM lines
)
SELECT dt, status_class, site, count(*) AS hits, count(DISTINCT guid) AS visitors FROM sites GROUP BY CUBE (dt, status_class, site)"""

ROLLING_WEEKLY_VISITORS_SQL = "WITH " + HITS_CTES + """, seen AS (SELECT CAST(substr(time_local, 1, 10) AS DATE) AS day, guid FROM hits)
SELECT strftime(d, '%Y%m%d') AS dt, count(*) AS hits, count(DISTINCT guid) AS visitors
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d FROM seen) JOIN seen ON day BETWEEN d - INTERVAL 6 DAY AND d
GROUP BY d"""

HOURLY_TRAFFIC_ANOMALIES_SQL = "WITH " + HITS_CTES + """, counted AS (
  SELECT date_trunc('hour', CAST(time_local AS TIMESTAMP)) AS h, count(*) AS n FROM hits GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h, min(h) AS first_h FROM counted
), based AS (
  SELECT a.h, coalesce(c.n, 0) AS hits, count(b.d) AS k, avg(coalesce(p.n, 0)) FILTER (b.d IS NOT NULL) AS expected,
         stddev_pop(coalesce(p.n, 0)) FILTER (b.d IS NOT NULL) AS spread, coalesce(sum(p.n), 0) AS total
  FROM hours a LEFT JOIN counted c USING (h)
  LEFT JOIN range(1, 8) AS b(d) ON a.h - to_days(CAST(b.d AS INTEGER)) >= a.first_h LEFT JOIN counted p ON p.h = a.h - to_days(CAST(b.d AS INTEGER))
  GROUP BY a.h, c.n
)
SELECT strftime(h, '%Y%m%d%H') AS hour_key, hits, CAST(k AS INTEGER) AS baseline_days, expected, spread,
       (hits - expected) / greatest(spread, sqrt(expected), 1) AS score
FROM based WHERE hits > 0 OR total > 0"""
