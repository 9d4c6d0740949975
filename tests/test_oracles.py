"""Every job that has a DuckDB statement of its result returns exactly those rows."""

import datetime as dt

import pytest

from clickflow.plans import change_jobs as cdc
from clickflow.plans import change_sql as csql
from clickflow.plans import goods_jobs as goods
from clickflow.plans import report_jobs as rep
from clickflow.plans import report_sql as rsql
from clickflow.plans import web_jobs as web
from clickflow.plans import web_sql as wsql
from tests.rows import assert_same, duck


def last_day(spark, data_dir):
    """The last day of the tables, as seen from the day after."""
    return rep.select_run_day_job(spark, data_dir, dt.date(2026, 3, 8), -1)


CASES = [
    (web.read_access_log_job, wsql.READ_ACCESS_LOG_SQL),
    (web.parse_access_log_job, wsql.PARSE_ACCESS_LOG_SQL),
    (web.flag_validity_job, wsql.FLAG_VALIDITY_SQL),
    (web.drop_invalid_job, wsql.DROP_INVALID_SQL),
    (web.exclude_pages_job, wsql.EXCLUDE_PAGES_SQL),
    (web.weblog_origin_job, wsql.WEBLOG_ORIGIN_SQL),
    (web.tag_event_date_job, wsql.TAG_EVENT_DATE_SQL),
    (web.clickstream_daily_etl_job, wsql.CLICKSTREAM_DAILY_ETL_SQL),
    (web.hit_gaps_job, wsql.HIT_GAPS_SQL),
    (web.assign_sessions_job, wsql.ASSIGN_SESSIONS_SQL),
    (web.visit_steps_job, wsql.VISIT_STEPS_SQL),
    (web.page_stay_job, wsql.PAGE_STAY_SQL),
    (web.click_pageviews_job, wsql.CLICK_PAGEVIEWS_SQL),
    (web.click_stream_visit_job, wsql.CLICK_STREAM_VISIT_SQL),
    (web.clickstream_skew_safe_etl_job, wsql.CLICK_PAGEVIEWS_STRICT_SQL),
    (web.session_fragments_job, wsql.SESSION_FRAGMENTS_SQL),
    (web.fragment_bounds_job, wsql.FRAGMENT_BOUNDS_SQL),
    (web.stitch_fragments_job, wsql.STITCH_FRAGMENTS_SQL),
    (goods.price_at_view_job, goods.PRICE_AT_VIEW_SQL),
    (goods.goods_views_and_sales_job, goods.GOODS_VIEWS_AND_SALES_SQL),
    (goods.reconcile_goods_job, goods.RECONCILE_GOODS_SQL),
    (web.click_pageviews_skew_safe_job, wsql.CLICK_PAGEVIEWS_STRICT_SQL),
    (web.skew_safe_visits_job, wsql.SKEW_SAFE_VISITS_SQL),
    (web.export_pageviews_text_job, wsql.EXPORT_PAGEVIEWS_TEXT_SQL),
    (web.write_daily_partition_job, wsql.WRITE_DAILY_PARTITION_SQL),
    (rep.normalize_log_time_job, rsql.NORMALIZE_LOG_TIME_SQL),
    (rep.add_time_keys_job, rsql.ADD_TIME_KEYS_SQL),
    (rep.add_epoch_millis_job, rsql.ADD_EPOCH_MILLIS_SQL),
    (last_day, rsql.SELECT_RUN_DAY_SQL),
    (rep.hourly_traffic_job, rsql.HOURLY_TRAFFIC_SQL),
    (rep.late_arrivals_by_day_job, rsql.LATE_ARRIVALS_BY_DAY_SQL),
    (rep.rejected_lines_report_job, rsql.REJECTED_LINES_REPORT_SQL),
    (rep.duplicate_lines_report_job, rsql.DUPLICATE_LINES_REPORT_SQL),
    (rep.status_code_daily_job, rsql.STATUS_CODE_DAILY_SQL),
    (rep.excluded_page_hits_job, rsql.EXCLUDED_PAGE_HITS_SQL),
    (rep.hot_user_report_job, rsql.HOT_USER_REPORT_SQL),
    (rep.session_rule_comparison_job, rsql.SESSION_RULE_COMPARISON_SQL),
    (rep.proxy_hits_by_utc_hour_job, rsql.PROXY_HITS_BY_UTC_HOUR_SQL),
    (rep.daily_traffic_summary_job, rsql.DAILY_TRAFFIC_SUMMARY_SQL),
    (rep.top_pages_per_day_job, rsql.TOP_PAGES_PER_DAY_SQL),
    (rep.entry_exit_pages_job, rsql.ENTRY_EXIT_PAGES_SQL),
    (rep.bounce_rate_by_entry_page_job, rsql.BOUNCE_RATE_BY_ENTRY_PAGE_SQL),
    (rep.page_transitions_job, rsql.PAGE_TRANSITIONS_SQL),
    (rep.visit_length_histogram_job, rsql.VISIT_LENGTH_HISTOGRAM_SQL),
    (rep.referrer_sources_job, rsql.REFERRER_SOURCES_SQL),
    (rep.new_vs_returning_visitors_job, rsql.NEW_VS_RETURNING_VISITORS_SQL),
    (rep.visitor_daily_activity_job, rsql.VISITOR_DAILY_ACTIVITY_SQL),
    (rep.sample_visits_job, rsql.SAMPLE_VISITS_SQL),
    (rep.restate_late_days_job, rsql.RESTATE_LATE_DAYS_SQL),
    (rep.checkout_funnel_job, rsql.CHECKOUT_FUNNEL_SQL),
    (cdc.read_change_entries_job, csql.READ_CHANGE_ENTRIES_SQL),
    (cdc.filter_change_entries_job, csql.FILTER_CHANGE_ENTRIES_SQL),
    (cdc.change_records_job, csql.CHANGE_RECORDS_SQL),
    (cdc.change_audit_job, csql.CHANGE_AUDIT_SQL),
    (cdc.last_change_per_batch_job, csql.LAST_CHANGE_PER_BATCH_SQL),
    (cdc.merged_change_per_batch_job, csql.MERGED_CHANGE_PER_BATCH_SQL),
    (cdc.cdc_protobuf_roundtrip_job, csql.CDC_PROTOBUF_ROUNDTRIP_SQL),
    (cdc.apply_changes_snapshot_job, csql.APPLY_CHANGES_SNAPSHOT_SQL),
    (cdc.row_version_history_job, csql.ROW_VERSION_HISTORY_SQL),
    (cdc.change_volume_by_table_hour_job, csql.CHANGE_VOLUME_BY_TABLE_HOUR_SQL),
    (cdc.transaction_sizes_job, csql.TRANSACTION_SIZES_SQL),
    (cdc.redelivered_entries_report_job, csql.REDELIVERED_ENTRIES_REPORT_SQL),
    (cdc.change_records_daily_landing_job, csql.CHANGE_RECORDS_DAILY_LANDING_SQL),
]


@pytest.fixture(scope="module")
def con001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, sf001, con001, job, sql):
    assert_same(job(spark, sf001), con001, sql)


ODD = {job.__name__: (job, sql) for job, sql in CASES}
ODD_CASES = [ODD[n] for n in ("weblog_origin_job", "click_stream_visit_job", "click_pageviews_skew_safe_job",
                              "change_records_job", "row_version_history_job", "apply_changes_snapshot_job",
                              "price_at_view_job", "reconcile_goods_job", "goods_views_and_sales_job",
                              "change_records_daily_landing_job", "merged_change_per_batch_job")]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_statement_on_odd_rows(spark, data_root, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), duck(odd), sql)
