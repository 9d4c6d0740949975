"""clickflow: clickstream and change-data jobs written as plain Spark DataFrame functions.

Two families of work live here:

* web analytics: raw access-log lines become cleaned hits, page views (session, step and
  dwell time) and visit summaries, written as day-partitioned Parquet tables, with a
  skew-resistant sessioniser for clients that produce a large share of all traffic;
* change data capture: database change-log entries become flat change records, JSON
  documents or protobuf payloads, current-state snapshots and version histories.

Every operator takes and returns DataFrames, so they compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"
