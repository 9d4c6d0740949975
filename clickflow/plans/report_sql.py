"""DuckDB statements that state what the report and time-key jobs return."""

from clickflow.plans.web_sql import HITS_CTES, session_ctes

NORMALIZE_CTE = r"""
norm AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(time_local, ''),
      '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}( [+-][0-9]{4})?')
    THEN strftime(timezone('UTC', try_strptime(CASE WHEN length(time_local) = 20 THEN time_local || ' +0000'
                                                    ELSE time_local END, '%d/%b/%Y:%H:%M:%S %z')),
                  '%Y-%m-%d %H:%M:%S') END AS log_time
  FROM proxy_hits
)"""

NORMALIZE_LOG_TIME_SQL = "WITH " + NORMALIZE_CTE + " SELECT hit_id, time_local, log_time FROM norm"

PROXY_HITS_BY_UTC_HOUR_SQL = "WITH " + NORMALIZE_CTE + """
SELECT coalesce(replace(substr(log_time, 1, 10), '-', '') || substr(log_time, 12, 2), 'unknown') AS hour_key,
       count(*) AS hits, count(DISTINCT guid) AS clients, CAST(coalesce(sum(bytes_sent), 0) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN status >= 400 THEN 1 ELSE 0 END) AS BIGINT) AS errors
FROM norm GROUP BY 1"""

ADD_TIME_KEYS_SQL = "WITH " + HITS_CTES + """
SELECT guid, time_local, substr(time_local, 1, 10) AS date, replace(substr(time_local, 1, 10), '-', '') AS day_key,
       strftime(strptime(time_local, '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H%M') AS minute_key,
       substr(time_local, 1, 7) AS month, substr(time_local, 12, 2) AS hour,
       strftime(strptime(time_local, '%Y-%m-%d %H:%M:%S'), '%d/%b/%Y:%H:%M:%S') AS clf
FROM hits"""

ADD_EPOCH_MILLIS_SQL = "WITH " + HITS_CTES + """
SELECT guid, time_local, epoch_ms(strptime(time_local, '%Y-%m-%d %H:%M:%S')) AS epoch_ms,
       epoch_ms(CAST(strptime(time_local, '%Y-%m-%d %H:%M:%S') AS DATE)::TIMESTAMP) AS day_start_ms
FROM hits"""

SELECT_RUN_DAY_SQL = "WITH " + HITS_CTES + """, d AS (
  SELECT *, replace(substr(time_local, 1, 10), '-', '') AS dt FROM hits
)
SELECT valid, remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer,
       http_user_agent, guid, dt FROM d WHERE dt = (SELECT max(dt) FROM d)"""

HOURLY_TRAFFIC_SQL = "WITH " + HITS_CTES + """
SELECT replace(substr(time_local, 1, 10), '-', '') || substr(time_local, 12, 2) AS hour_key, count(*) AS hits,
       count(DISTINCT guid) AS visitors, count(DISTINCT remote_addr) AS addresses,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(body_bytes_sent, '[0-9]+')
                              THEN TRY_CAST(body_bytes_sent AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM hits GROUP BY 1"""

LATE_ARRIVALS_BY_DAY_SQL = r"""
WITH t AS (SELECT received_at, string_split(rtrim(value, ' '), ' ') AS tok FROM access_lines),
e AS (
  SELECT received_at, tok[5] || ' ' || tok[6] AS t FROM t
  WHERE len(tok) >= 6 AND regexp_full_match(tok[5] || ' ' || tok[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(tok[5] || ' ' || tok[6], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), m AS (
  SELECT substr(t, 1, 10) AS event_date, epoch_us(received_at) AS rec_us,
         epoch_ms(strptime(t, '%Y-%m-%d %H:%M:%S')) * 1000 AS ev_us FROM e
)
SELECT event_date, count(*) AS lines,
       CAST(sum(CASE WHEN rec_us >= epoch_ms(CAST(event_date AS DATE) + INTERVAL 1 DAY) * 1000 THEN 1 ELSE 0 END)
            AS BIGINT) AS late_lines,
       CAST(max(floor((rec_us - ev_us) / 1000000)) AS BIGINT) AS max_delay_s
FROM m GROUP BY event_date"""

REJECTED_LINES_REPORT_SQL = "WITH " + HITS_CTES + """
SELECT CASE WHEN len(string_split(rtrim(value, ' '), ' ')) >= 12
             AND regexp_matches(string_split(rtrim(value, ' '), ' ')[5], '\\S')
            THEN string_split(rtrim(value, ' '), ' ')[5] ELSE 'unknown' END AS event_time,
       reject_reason, count(*) AS lines, count(DISTINCT value) AS distinct_values
FROM flagged WHERE reject_reason IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_LINES_REPORT_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT (source_file, line_no)) AS positions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM access_lines WHERE value <> '' GROUP BY value HAVING count(*) > 1"""

STATUS_CODE_DAILY_SQL = "WITH " + HITS_CTES + """
SELECT replace(split_part(time_local, ' ', 1), '-', '') AS dt, CAST(TRY_CAST(status AS INTEGER) AS INTEGER) AS status,
       count(*) AS lines
FROM flagged
WHERE (reject_reason IS NULL OR reject_reason = 'http_error')
  AND regexp_full_match(split_part(time_local, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(split_part(time_local, ' ', 1), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2"""

EXCLUDED_PAGE_HITS_SQL = "WITH " + HITS_CTES + r""", cut AS (
  SELECT request, regexp_replace(lower(regexp_replace(request, '\?.*$', '')), '/+$', '') AS c FROM valid_hits
), lst AS (
  SELECT DISTINCT request, regexp_replace(lower(regexp_replace(request, '\?.*$', '')), '/+$', '') AS c
  FROM excluded_paths
)
SELECT l.request,
       CAST(count(CASE WHEN h.request = l.request THEN 1 END) AS BIGINT) AS removed,
       CAST(count(CASE WHEN h.request IS NOT NULL AND h.request NOT IN (SELECT request FROM excluded_paths)
                       THEN 1 END) AS BIGINT) AS near_kept
FROM lst l LEFT JOIN cut h ON h.c = l.c
GROUP BY l.request"""

HOT_USER_REPORT_SQL = "WITH " + session_ctes() + """, per AS (
  SELECT guid, CAST(sum(pageVisits) AS BIGINT) AS hits, count(*) AS sessions,
         CAST(max(pageVisits) AS BIGINT) AS longest_session FROM visits GROUP BY guid
)
SELECT guid, hits, hits / (SELECT sum(hits) FROM per) AS share, sessions, longest_session
FROM per WHERE hits / (SELECT sum(hits) FROM per) >= 0.01"""

SESSION_RULE_COMPARISON_SQL = "WITH " + session_ctes() + """, strict_new AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, count(*) AS n FROM gaps
  WHERE gap_prev_ms IS NULL OR gap_prev_ms >= 1800000 GROUP BY 1
), incl AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, CAST(sum(new_flag) AS BIGINT) AS n,
         CAST(sum(CASE WHEN gap_prev_ms = 1800000 THEN 1 ELSE 0 END) AS BIGINT) AS b FROM marked GROUP BY 1
)
SELECT coalesce(i.dt, s.dt) AS dt, coalesce(i.n, 0) AS visits_inclusive, coalesce(s.n, 0) AS visits_strict,
       coalesce(i.b, 0) AS boundary_gaps
FROM incl i FULL OUTER JOIN strict_new s ON i.dt = s.dt
WHERE coalesce(i.n, 0) > 0 OR coalesce(s.n, 0) > 0"""

DAILY_TRAFFIC_SUMMARY_SQL = "WITH " + session_ctes() + """, v AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, count(*) AS page_views, count(DISTINCT guid) AS visitors,
         CAST(sum(page_staylong) AS BIGINT) AS dwell_ms FROM pv GROUP BY 1
), s AS (
  SELECT replace(substr(inTime, 1, 10), '-', '') AS dt, count(*) AS visits,
         CAST(sum(CASE WHEN pageVisits = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounces,
         avg(pageVisits) AS pages_per_visit FROM visits GROUP BY 1
)
SELECT coalesce(v.dt, s.dt) AS dt, coalesce(page_views, 0) AS page_views, coalesce(visitors, 0) AS visitors,
       coalesce(dwell_ms, 0) AS dwell_ms, coalesce(visits, 0) AS visits, coalesce(bounces, 0) AS bounces,
       pages_per_visit
FROM v FULL OUTER JOIN s ON v.dt = s.dt"""

TOP_PAGES_PER_DAY_SQL = "WITH " + session_ctes() + """, c AS (
  SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, request, count(*) AS views FROM pv GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY views DESC, request ASC) AS INTEGER) AS rank FROM c
)
SELECT dt, rank, request, views FROM r WHERE rank <= 10"""

ENTRY_EXIT_PAGES_SQL = "WITH " + session_ctes() + """
SELECT v.request, v.views, coalesce(e.n, 0) AS entries, coalesce(x.n, 0) AS exits
FROM (SELECT request, count(*) AS views FROM pv GROUP BY 1) v
LEFT JOIN (SELECT inPage, count(*) AS n FROM visits GROUP BY 1) e ON e.inPage = v.request
LEFT JOIN (SELECT outPage, count(*) AS n FROM visits GROUP BY 1) x ON x.outPage = v.request"""

BOUNCE_RATE_BY_ENTRY_PAGE_SQL = "WITH " + session_ctes() + """
SELECT inPage, count(*) AS visits, CAST(sum(CASE WHEN pageVisits = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounces,
       sum(CASE WHEN pageVisits = 1 THEN 1 ELSE 0 END) / count(*) AS bounce_rate
FROM visits GROUP BY inPage"""

PAGE_TRANSITIONS_SQL = "WITH " + session_ctes() + """
SELECT a.request AS from_request, b.request AS to_request, count(*) AS transitions, avg(a.page_staylong) AS mean_gap_ms
FROM pv a JOIN pv b ON a.session = b.session AND b.visit_step = a.visit_step + 1
GROUP BY 1, 2"""

VISIT_LENGTH_HISTOGRAM_SQL = "WITH " + session_ctes() + """
SELECT CASE WHEN pageVisits <= 4 THEN CAST(pageVisits AS VARCHAR) WHEN pageVisits <= 9 THEN '5-9'
            WHEN pageVisits <= 19 THEN '10-19' WHEN pageVisits <= 49 THEN '20-49' WHEN pageVisits <= 99 THEN '50-99'
            ELSE '100+' END AS bin,
       count(*) AS visits,
       avg(epoch(strptime(outTime, '%Y-%m-%d %H:%M:%S')) - epoch(strptime(inTime, '%Y-%m-%d %H:%M:%S')))
         AS mean_duration_s
FROM visits GROUP BY 1"""

REFERRER_SOURCES_SQL = "WITH " + session_ctes() + r""", r AS (
  SELECT replace(referal, '"', '') AS r, pageVisits FROM visits
)
SELECT CASE WHEN r = '-' OR r = '' THEN 'direct'
            WHEN strpos(r, '://') > 0 THEN lower(regexp_extract(r, '://([^/?]*)', 1)) ELSE 'other' END AS source,
       count(*) AS visits, avg(pageVisits) AS mean_pages
FROM r GROUP BY 1"""

NEW_VS_RETURNING_VISITORS_SQL = "WITH " + HITS_CTES + """, d AS (
  SELECT DISTINCT guid, replace(substr(time_local, 1, 10), '-', '') AS dt FROM hits
), f AS (SELECT guid, min(dt) AS first_dt FROM d GROUP BY guid)
SELECT d.dt, count(*) AS visitors, CAST(sum(CASE WHEN d.dt = f.first_dt THEN 1 ELSE 0 END) AS BIGINT) AS new_visitors,
       CAST(sum(CASE WHEN d.dt = f.first_dt THEN 0 ELSE 1 END) AS BIGINT) AS returning_visitors
FROM d JOIN f USING (guid) GROUP BY d.dt"""

VISITOR_DAILY_ACTIVITY_SQL = "WITH " + session_ctes() + """, a AS (
  SELECT guid, replace(substr(time_local, 1, 10), '-', '') AS dt, count(*) AS hits, count(DISTINCT request) AS pages,
         CAST(sum(page_staylong) AS BIGINT) AS dwell_ms FROM pv GROUP BY 1, 2
), s AS (SELECT guid, replace(substr(inTime, 1, 10), '-', '') AS dt, count(*) AS n FROM visits GROUP BY 1, 2)
SELECT a.guid, a.dt, hits, pages, dwell_ms, coalesce(s.n, 0) AS visits
FROM a LEFT JOIN s ON a.guid = s.guid AND a.dt = s.dt"""

SAMPLE_VISITS_SQL = "WITH " + session_ctes() + """
SELECT session, visit_step, guid, time_local, request, page_staylong FROM pv
WHERE ('0x' || right(session, 4))::INTEGER % 100 < 1"""

RESTATE_LATE_DAYS_SQL = "WITH " + HITS_CTES + """
SELECT replace(substr(time_local, 1, 10), '-', '') AS dt,
       CAST(sum(CASE WHEN received_at > (SELECT max(strptime(time_local, '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ FROM hits)
                THEN 1 ELSE 0 END) AS BIGINT) AS late_hits,
       count(*) AS all_hits
FROM hits GROUP BY 1 HAVING late_hits > 0"""

CHECKOUT_FUNNEL_SQL = "WITH " + session_ctes() + """, v AS (
  SELECT session, min(time_local) AS inTime,
         max(CASE WHEN starts_with(request, '/goods/') THEN 1 ELSE 0 END) AS g,
         max(CASE WHEN starts_with(request, '/cart') THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN starts_with(request, '/order/') THEN 1 ELSE 0 END) AS o
  FROM pv GROUP BY session
)
SELECT replace(substr(inTime, 1, 10), '-', '') AS dt, count(*) AS visits, CAST(sum(g) AS BIGINT) AS product_visits,
       CAST(sum(c) AS BIGINT) AS cart_visits, CAST(sum(o) AS BIGINT) AS order_visits
FROM v GROUP BY 1"""
