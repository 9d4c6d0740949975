"""DuckDB statements that state what the web-log jobs return, over tables registered by name.

They are written the plain way (one window per client, no buckets), so comparing them with
the Spark jobs checks the bucketed sessioniser against an independent formulation.
"""

# Parsed, validated and cleaned hits; later statements build on these CTEs.
HITS_CTES = r"""
parsed AS (
  SELECT source_file, line_no, received_at, value, string_split(rtrim(value, ' '), ' ') AS t
  FROM access_lines
), fields AS (
  SELECT source_file, line_no, received_at, value, len(t) AS token_count,
    CASE WHEN len(t) >= 12 THEN t[1] END AS guid,
    CASE WHEN len(t) >= 12 THEN t[2] END AS remote_addr,
    CASE WHEN len(t) >= 12 THEN t[3] END AS remote_user,
    CASE WHEN len(t) >= 12 THEN t[5] || ' ' || t[6] END AS time_local,
    CASE WHEN len(t) >= 12 THEN t[8] END AS request,
    CASE WHEN len(t) >= 12 THEN t[10] END AS status,
    CASE WHEN len(t) >= 12 THEN t[11] END AS body_bytes_sent,
    CASE WHEN len(t) >= 12 THEN t[12] END AS http_referer,
    CASE WHEN len(t) >= 12 THEN array_to_string(t[12:], '') END AS http_user_agent
  FROM parsed
), flagged AS (
  SELECT *,
    CASE WHEN token_count < 12 THEN 'short_line'
         WHEN NOT regexp_full_match(status, '[+-]?[0-9]+') OR TRY_CAST(status AS INTEGER) IS NULL THEN 'bad_status'
         WHEN TRY_CAST(status AS INTEGER) >= 400 THEN 'http_error'
         WHEN NOT regexp_full_match(time_local, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(time_local, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    END AS reject_reason
  FROM fields
), valid_hits AS (
  SELECT true AS valid, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
         http_referer, http_user_agent, guid, received_at
  FROM flagged WHERE reject_reason IS NULL
), hits AS (
  SELECT * FROM valid_hits v WHERE NOT EXISTS (SELECT 1 FROM excluded_paths e WHERE e.request = v.request)
)"""

HIT_COLS = ("valid, remote_addr, remote_user, time_local, request, status, body_bytes_sent, http_referer, "
            "http_user_agent, guid")

# Plain sessionisation of the hits: gaps, sessions (inclusive rule), steps and dwell times.
def session_ctes(inclusive: bool = True) -> str:
    cmp = "<=" if inclusive else "<"
    return HITS_CTES + rf""", ordered AS (
  SELECT *, epoch_ms(strptime(time_local, '%Y-%m-%d %H:%M:%S')) AS ts_ms FROM hits
), gaps AS (
  SELECT *, row_number() OVER w AS seq,
         ts_ms - lag(ts_ms) OVER w AS gap_prev_ms, lead(ts_ms) OVER w - ts_ms AS gap_next_ms
  FROM ordered
  WINDOW w AS (PARTITION BY guid ORDER BY ts_ms, request, remote_addr, status, body_bytes_sent, http_referer,
               http_user_agent, remote_user)
), marked AS (
  SELECT *, CASE WHEN gap_prev_ms IS NULL OR NOT (gap_prev_ms {cmp} 1800000) THEN 1 ELSE 0 END AS new_flag FROM gaps
), numbered AS (
  SELECT *, sum(new_flag) OVER (PARTITION BY guid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sess_no FROM marked
), pv AS (
  SELECT *, md5(guid || '&' || first_value(time_local) OVER s) AS session,
         CAST(row_number() OVER s AS INTEGER) AS visit_step,
         CASE WHEN gap_next_ms IS NOT NULL AND gap_next_ms {cmp} 1800000 THEN gap_next_ms ELSE 60000 END
           AS page_staylong
  FROM numbered
  WINDOW s AS (PARTITION BY guid, sess_no ORDER BY seq)
), visits AS (
  SELECT any_value(guid) AS guid, session,
         arg_min(remote_addr, visit_step) AS remote_addr, min(time_local) AS inTime, max(time_local) AS outTime,
         arg_min(request, visit_step) AS inPage, arg_max(request, visit_step) AS outPage,
         arg_min(http_referer, visit_step) AS referal, CAST(count(*) AS INTEGER) AS pageVisits
  FROM pv GROUP BY session
)"""


PAGEVIEW_SELECT = ("session, remote_addr, time_local, request, visit_step, page_staylong, "
                   "http_referer AS htp_referer, http_user_agent, body_bytes_sent AS body_bytes_send, status, guid")

READ_ACCESS_LOG_SQL = "SELECT source_file, line_no, received_at, value FROM access_lines"

PARSE_ACCESS_LOG_SQL = "WITH " + HITS_CTES + """
SELECT source_file, line_no, CAST(token_count AS INTEGER) AS token_count, guid, remote_addr, remote_user, time_local,
       request, status, body_bytes_sent, http_referer, http_user_agent FROM fields"""

FLAG_VALIDITY_SQL = "WITH " + HITS_CTES + """
SELECT source_file, line_no, reject_reason IS NULL AS valid, reject_reason, guid, time_local, request, status
FROM flagged"""

DROP_INVALID_SQL = "WITH " + HITS_CTES + f" SELECT {HIT_COLS} FROM valid_hits"

EXCLUDE_PAGES_SQL = "WITH " + HITS_CTES + f" SELECT {HIT_COLS} FROM hits"

WEBLOG_ORIGIN_SQL = EXCLUDE_PAGES_SQL

TAG_EVENT_DATE_SQL = """
WITH t AS (SELECT source_file, line_no, value, string_split(rtrim(value, ' '), ' ') AS tok FROM access_lines)
SELECT source_file, line_no, value,
       CASE WHEN len(tok) >= 12 AND regexp_matches(tok[5], '\\S') THEN tok[5] ELSE 'unknown' END AS event_time
FROM t"""

HIT_GAPS_SQL = "WITH " + session_ctes() + """
SELECT guid, CAST(seq AS INTEGER) AS seq, time_local, request, gap_prev_ms, gap_next_ms FROM gaps"""

ASSIGN_SESSIONS_SQL = "WITH " + session_ctes() + """
SELECT guid, CAST(seq AS INTEGER) AS seq, time_local, request, session, visit_step = 1 AS is_new FROM pv"""

VISIT_STEPS_SQL = "WITH " + session_ctes() + " SELECT session, visit_step, guid, time_local, request FROM pv"

PAGE_STAY_SQL = "WITH " + session_ctes() + " SELECT session, visit_step, page_staylong FROM pv"

CLICK_PAGEVIEWS_SQL = "WITH " + session_ctes() + f" SELECT {PAGEVIEW_SELECT} FROM pv"

CLICK_STREAM_VISIT_SQL = "WITH " + session_ctes() + (
    " SELECT guid, session, remote_addr, inTime, outTime, inPage, outPage, referal, pageVisits FROM visits")

CLICK_PAGEVIEWS_STRICT_SQL = "WITH " + session_ctes(False) + f" SELECT {PAGEVIEW_SELECT} FROM pv"

SKEW_SAFE_VISITS_SQL = "WITH " + session_ctes(False) + (
    " SELECT guid, session, remote_addr, inTime, outTime, inPage, outPage, referal, pageVisits FROM visits")

CLICKSTREAM_DAILY_ETL_SQL = "WITH " + session_ctes() + """
SELECT guid, session, remote_addr, inTime, outTime, inPage, outPage, referal, pageVisits,
       replace(substr(inTime, 1, 10), '-', '') AS dt FROM visits"""

# Fragments: sessions cut at hour buckets with the strict rule, and their bounds.
FRAGMENT_CTES = HITS_CTES + r""", ordered AS (
  SELECT *, epoch_ms(strptime(time_local, '%Y-%m-%d %H:%M:%S')) AS ts_ms,
         CAST(floor(epoch(strptime(time_local, '%Y-%m-%d %H:%M:%S')) / 3600) AS BIGINT) AS bucket
  FROM hits
), fg AS (
  SELECT *, row_number() OVER w AS rn, ts_ms - lag(ts_ms) OVER w AS pgap, lead(ts_ms) OVER w - ts_ms AS ngap
  FROM ordered
  WINDOW w AS (PARTITION BY guid, bucket ORDER BY ts_ms, request, remote_addr, status, body_bytes_sent,
               http_referer, http_user_agent, remote_user)
), fm AS (
  SELECT *, sum(CASE WHEN pgap IS NULL OR pgap >= 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY guid, bucket ORDER BY rn ROWS UNBOUNDED PRECEDING) AS fragment
  FROM fg
), frags AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY guid, bucket, fragment ORDER BY rn) AS INTEGER) AS frag_step,
         CASE WHEN ngap IS NOT NULL AND ngap < 1800000 THEN ngap ELSE 60000 END AS frag_stay
  FROM fm
), bounds AS (
  SELECT guid, bucket, CAST(fragment AS INTEGER) AS fragment, min(time_local) AS first_time,
         max(time_local) AS last_time, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS hits
  FROM frags GROUP BY guid, bucket, fragment
), chain AS (
  SELECT *, lag(last_ms) OVER g AS prev_last, lead(first_ms) OVER g AS next_first,
         sum(hits) OVER (g ROWS UNBOUNDED PRECEDING) - hits AS before_hits
  FROM bounds WINDOW g AS (PARTITION BY guid ORDER BY first_ms)
), chain2 AS (
  SELECT *, sum(CASE WHEN prev_last IS NULL OR first_ms - prev_last >= 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY guid ORDER BY first_ms ROWS UNBOUNDED PRECEDING) AS chain_no
  FROM chain
), stitched AS (
  SELECT guid, bucket, fragment,
         md5(guid || '&' || first_value(first_time) OVER c) AS session,
         CAST(before_hits - first_value(before_hits) OVER c AS INTEGER) AS step_offset,
         CASE WHEN next_first IS NOT NULL AND next_first - last_ms < 1800000 THEN next_first - last_ms
              ELSE 60000 END AS tail_stay
  FROM chain2 WINDOW c AS (PARTITION BY guid, chain_no ORDER BY first_ms)
)"""

SESSION_FRAGMENTS_SQL = "WITH " + FRAGMENT_CTES + """
SELECT guid, bucket, CAST(fragment AS INTEGER) AS fragment, frag_step, time_local, request, frag_stay FROM frags"""

FRAGMENT_BOUNDS_SQL = "WITH " + FRAGMENT_CTES + (
    " SELECT guid, bucket, fragment, first_time, last_time, hits FROM bounds")

STITCH_FRAGMENTS_SQL = "WITH " + FRAGMENT_CTES + (
    " SELECT guid, bucket, fragment, session, step_offset, tail_stay FROM stitched")

EXPORT_PAGEVIEWS_TEXT_SQL = "WITH " + session_ctes() + """
SELECT '(' || concat_ws(chr(1), 'true', coalesce(remote_addr, ''), coalesce(remote_user, ''), coalesce(time_local, ''),
                        coalesce(request, ''), coalesce(status, ''), coalesce(body_bytes_sent, ''),
                        coalesce(http_referer, ''), coalesce(http_user_agent, ''), coalesce(guid, ''))
       || ',' || session || ',' || visit_step || ',' || page_staylong || ')' AS value
FROM pv"""

WRITE_DAILY_PARTITION_SQL = "WITH " + HITS_CTES + """
SELECT replace(substr(time_local, 1, 10), '-', '') AS dt, count(*) AS rows FROM hits GROUP BY 1"""
