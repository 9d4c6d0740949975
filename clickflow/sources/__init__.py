"""Readers and writers: landed log files, change-log entries, daily Parquet tables, text and topics."""
