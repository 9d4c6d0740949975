"""DuckDB statements that state what the change-data jobs return."""

# Data entries, their changed rows, and each row's shown image folded last-value-wins.
RECORD_CTES = r"""
data AS (
  SELECT * FROM binlog_entries WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
), dml_rows AS (
  SELECT d.batch_id, d.entry_seq, CAST(i AS INTEGER) AS row_no,
         CASE WHEN upper(d.event_type) = 'DELETE' THEN d.rows[i + 1].before ELSE d.rows[i + 1].after END AS img
  FROM data d, unnest(range(len(coalesce(d.rows, [])))) AS t(i)
  WHERE upper(d.event_type) IN ('INSERT', 'UPDATE', 'DELETE')
), cells AS (
  SELECT batch_id, entry_seq, row_no, j, img[j + 1].name AS name, coalesce(img[j + 1].value, '') AS value
  FROM dml_rows, unnest(range(len(coalesce(img, [])))) AS t(j)
  WHERE img[j + 1].name IS NOT NULL
), last_cells AS (
  SELECT batch_id, entry_seq, row_no, name, arg_max(value, j) AS value FROM cells GROUP BY ALL
), row_maps AS (
  SELECT batch_id, entry_seq, row_no, map_from_entries(list({'key': name, 'value': value})) AS columns
  FROM last_cells GROUP BY ALL
), record_keys AS (
  SELECT batch_id, entry_seq, row_no FROM dml_rows
  UNION ALL
  SELECT batch_id, entry_seq, 0 FROM data WHERE upper(coalesce(event_type, '')) NOT IN ('INSERT', 'UPDATE', 'DELETE')
), records AS (
  SELECT k.batch_id, k.entry_seq, k.row_no, d.logfile_name AS logfileName, d.logfile_offset AS logfileOffset,
         d.execute_time AS executeTime, d.schema_name AS schemaName, d.table_name AS tableName,
         lower(d.event_type) AS eventType,
         coalesce(m.columns, map([]::VARCHAR[], []::VARCHAR[])) AS columns
  FROM record_keys k JOIN data d USING (batch_id, entry_seq)
  LEFT JOIN row_maps m USING (batch_id, entry_seq, row_no)
)"""

READ_CHANGE_ENTRIES_SQL = "SELECT * FROM binlog_entries"

FILTER_CHANGE_ENTRIES_SQL = """
SELECT batch_id, entry_seq, schema_name, table_name, event_type FROM binlog_entries
WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')"""

CHANGE_RECORDS_SQL = "WITH " + RECORD_CTES + " SELECT * FROM records"

CHANGE_AUDIT_SQL = r"""
WITH data AS (
  SELECT * FROM binlog_entries WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
    AND upper(event_type) IN ('INSERT', 'UPDATE', 'DELETE')
), r AS (
  SELECT d.batch_id, d.entry_seq, CAST(i AS INTEGER) AS row_no, d.table_name, lower(d.event_type) AS ev, d.rows[i + 1] AS rw
  FROM data d, unnest(range(len(coalesce(d.rows, [])))) AS t(i)
), imgs AS (
  SELECT batch_id, entry_seq, row_no, table_name, ev, 'before' AS image, rw.before AS img FROM r WHERE ev IN ('delete', 'update')
  UNION ALL
  SELECT batch_id, entry_seq, row_no, table_name, ev, 'after', rw.after FROM r WHERE ev IN ('insert', 'update')
)
SELECT batch_id, entry_seq, row_no, image, CAST(j AS INTEGER) AS pos, table_name AS tableName, ev AS eventType,
       img[j + 1].name AS name, coalesce(img[j + 1].value, '') AS value
FROM imgs, unnest(range(len(coalesce(img, [])))) AS t(j)"""

CHANGES_HEADER = "logfileName, logfileOffset, executeTime, schemaName, tableName, eventType"

# The last data entry of each batch and all cells of the batch in entry and row order.
BATCH_CTES = RECORD_CTES + r""", last_entry AS (
  SELECT batch_id, max(entry_seq) AS entry_seq FROM data GROUP BY batch_id
), header AS (
  SELECT d.batch_id, d.logfile_name AS logfileName, d.logfile_offset AS logfileOffset, d.execute_time AS executeTime,
         d.schema_name AS schemaName, d.table_name AS tableName, lower(d.event_type) AS eventType, d.entry_seq
  FROM data d JOIN last_entry l USING (batch_id, entry_seq)
)"""

LAST_CHANGE_PER_BATCH_SQL = "WITH " + BATCH_CTES + """, lc AS (
  SELECT c.batch_id, c.name, arg_max(c.value, (c.row_no, c.j)) AS value
  FROM cells c JOIN header h ON c.batch_id = h.batch_id AND c.entry_seq = h.entry_seq GROUP BY ALL
), lm AS (SELECT batch_id, map_from_entries(list({'key': name, 'value': value})) AS columns FROM lc GROUP BY batch_id)
SELECT h.batch_id, h.logfileName, h.logfileOffset, h.executeTime, h.schemaName, h.tableName, h.eventType,
       coalesce(lm.columns, map([]::VARCHAR[], []::VARCHAR[])) AS columns
FROM header h LEFT JOIN lm USING (batch_id)"""

MERGED_CHANGE_PER_BATCH_SQL = "WITH " + BATCH_CTES + """, mc AS (
  SELECT batch_id, name, arg_max(value, (entry_seq, row_no, j)) AS value FROM cells GROUP BY ALL
), mm AS (SELECT batch_id, map_from_entries(list({'key': name, 'value': value})) AS columns FROM mc GROUP BY batch_id)
SELECT h.batch_id, h.logfileName, h.logfileOffset, h.executeTime, h.schemaName, h.tableName, h.eventType,
       coalesce(mm.columns, map([]::VARCHAR[], []::VARCHAR[])) AS columns
FROM header h LEFT JOIN mm USING (batch_id)"""

CDC_PROTOBUF_ROUNDTRIP_SQL = "WITH " + BATCH_CTES + """, mc AS (
  SELECT batch_id, name, arg_max(value, (entry_seq, row_no, j)) AS value FROM cells GROUP BY ALL
), mm AS (SELECT batch_id, map_from_entries(list({'key': name, 'value': value})) AS columns FROM mc GROUP BY batch_id)
SELECT h.batch_id, false AS corrupt, coalesce(h.logfileName, '') AS logfileName, coalesce(h.logfileOffset, 0) AS logfileOffset,
       coalesce(h.executeTime, 0) AS executeTime, coalesce(h.schemaName, '') AS schemaName,
       coalesce(h.tableName, '') AS tableName, coalesce(h.eventType, '') AS eventType,
       coalesce(mm.columns, map([]::VARCHAR[], []::VARCHAR[])) AS columns
FROM header h LEFT JOIN mm USING (batch_id)"""

KEYED_CTES = RECORD_CTES + """, keyed AS (
  SELECT *, element_at(columns, 'id')[1] AS id FROM records
  WHERE eventType IN ('insert', 'update', 'delete') AND element_at(columns, 'id')[1] IS NOT NULL
)"""

APPLY_CHANGES_SNAPSHOT_SQL = "WITH " + KEYED_CTES + """, last AS (
  SELECT schemaName, tableName, id,
         arg_max({'ev': eventType, 'columns': columns, 'f': logfileName, 'o': logfileOffset},
                 (logfileName, logfileOffset, row_no)) AS l
  FROM keyed GROUP BY ALL
)
SELECT schemaName, tableName, id, l.columns AS columns, l.f AS last_file, l.o AS last_offset
FROM last WHERE l.ev <> 'delete'"""

ROW_VERSION_HISTORY_SQL = "WITH " + KEYED_CTES + """, dedup AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY logfileName, logfileOffset, row_no ORDER BY batch_id) = 1
), v AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(executeTime) OVER w AS valid_to_ms,
         lead(executeTime) OVER w IS NULL AND lead(1) OVER w IS NULL AS last_flag
  FROM dedup WINDOW w AS (PARTITION BY schemaName, tableName, id ORDER BY logfileName, logfileOffset, row_no)
)
SELECT schemaName, tableName, id, version, eventType AS event, executeTime AS valid_from_ms, valid_to_ms,
       last_flag AND eventType <> 'delete' AS is_current, columns
FROM v"""

CHANGE_VOLUME_BY_TABLE_HOUR_SQL = "WITH " + RECORD_CTES + """
SELECT strftime(make_timestamp(executeTime * 1000), '%Y%m%d%H') AS hour_key, schemaName, tableName, eventType,
       count(DISTINCT (logfileName, logfileOffset, row_no)) AS changes,
       count(DISTINCT (logfileName, logfileOffset)) AS entries
FROM records GROUP BY ALL"""

TRANSACTION_SIZES_SQL = r"""
WITH m AS (
  SELECT *,
    max(CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN entry_seq END)
      OVER (PARTITION BY batch_id ORDER BY entry_seq ROWS UNBOUNDED PRECEDING) AS b_seq,
    max(CASE WHEN entry_type = 'TRANSACTIONEND' THEN entry_seq END)
      OVER (PARTITION BY batch_id ORDER BY entry_seq ROWS UNBOUNDED PRECEDING) AS e_seq
  FROM binlog_entries
), t AS (
  SELECT * FROM m WHERE b_seq IS NOT NULL AND (e_seq IS NULL OR e_seq < b_seq OR e_seq = entry_seq)
), g AS (
  SELECT batch_id, b_seq,
    max(CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN logfile_name END) AS logfile_name,
    max(CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN logfile_offset END) AS begin_offset,
    CAST(count(CASE WHEN entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') THEN 1 END) AS INTEGER) AS data_entries,
    CAST(coalesce(sum(CASE WHEN entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND') THEN len(coalesce(rows, [])) END), 0)
         AS INTEGER) AS changed_rows,
    CAST(count(DISTINCT CASE WHEN entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')
                        THEN coalesce(schema_name, '') || '.' || coalesce(table_name, '') END) AS INTEGER) AS tables,
    max(CASE WHEN entry_type = 'TRANSACTIONEND' THEN execute_time END)
      - max(CASE WHEN entry_type = 'TRANSACTIONBEGIN' THEN execute_time END) AS duration_ms
  FROM t GROUP BY batch_id, b_seq
)
SELECT DISTINCT logfile_name, begin_offset, data_entries, changed_rows, tables, duration_ms FROM g"""

REDELIVERED_ENTRIES_REPORT_SQL = """
SELECT logfile_name, logfile_offset, count(*) AS deliveries, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT (entry_type, schema_name, table_name, event_type, rows)) = 1 AS same_content
FROM binlog_entries GROUP BY logfile_name, logfile_offset HAVING count(*) > 1"""

CHANGE_RECORDS_DAILY_LANDING_SQL = "WITH " + RECORD_CTES + """
SELECT strftime(make_timestamp(f.executeTime * 1000), '%Y%m%d') AS dt, logfileName, logfileOffset, row_no,
       f.batch_id AS batch_id, f.executeTime AS executeTime, f.schemaName AS schemaName, f.tableName AS tableName,
       f.eventType AS eventType, f.columns AS columns
FROM (
  SELECT logfileName, logfileOffset, row_no,
         arg_min({'batch_id': batch_id, 'executeTime': executeTime, 'schemaName': schemaName, 'tableName': tableName,
                  'eventType': eventType, 'columns': columns}, batch_id) AS f
  FROM records GROUP BY logfileName, logfileOffset, row_no
)"""

