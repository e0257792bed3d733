"""Tests that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from tallyweek.plans import (
    audits,
    behaviour,
    engagement,
    reports,
    restatements,
    rollups,
    stores,
    streams,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    rollups.daily_rollup: rollups.DAILY_ROLLUP_SQL,
    rollups.daily_rollup_pivot: rollups.DAILY_ROLLUP_SQL,
    rollups.daily_rollup_one_day: rollups.DAILY_ROLLUP_ONE_DAY_SQL,
    rollups.daily_counts_long: rollups.DAILY_COUNTS_LONG_SQL,
    rollups.event_time_daily_rollup: rollups.EVENT_TIME_DAILY_ROLLUP_SQL,
    rollups.deduplicated_daily_rollup: rollups.DEDUPLICATED_DAILY_ROLLUP_SQL,
    rollups.weekly_rollup: rollups.WEEKLY_ROLLUP_SQL,
    rollups.normalized_weekly_rollup: rollups.NORMALIZED_WEEKLY_ROLLUP_SQL,
    rollups.weekly_rollup_all_targets: rollups.WEEKLY_ROLLUP_ALL_TARGETS_SQL,
    rollups.weekly_rollup_gap: rollups.WEEKLY_ROLLUP_GAP_SQL,
    rollups.rollup_union_all: rollups.ROLLUP_UNION_ALL_SQL,
    rollups.day_coverage: rollups.DAY_COVERAGE_SQL,
    rollups.missing_days: rollups.MISSING_DAYS_SQL,
    rollups.processed_days: rollups.PROCESSED_DAYS_SQL,
    rollups.window_coverage: rollups.WINDOW_COVERAGE_SQL,
    rollups.raw_events: rollups.RAW_EVENTS_SQL,
    stores.daily_store_merge: stores.DAILY_STORE_MERGE_SQL,
    stores.daily_resume: stores.DAILY_RESUME_SQL,
    stores.weekly_catch_up: stores.WEEKLY_CATCH_UP_SQL,
    stores.events_weekly_job: stores.EVENTS_WEEKLY_JOB_SQL,
    stores.legacy_label_repair: stores.LEGACY_LABEL_REPAIR_SQL,
    stores.weekly_roll_forward: stores.WEEKLY_ROLL_FORWARD_SQL,
    stores.user_lifetime_upsert: stores.USER_LIFETIME_UPSERT_SQL,
    stores.csv_handoff_job: stores.WEEKLY_REPORTS_OF_LOG_SQL,
    stores.account_erasure_job: stores.ERASURE_RECEIPT_SQL,
    stores.raw_log_export: stores.RAW_LOG_EXPORT_SQL,
    stores.weekly_report_export: stores.WEEKLY_REPORT_EXPORT_SQL,
    restatements.resent_day_refresh: restatements.RESENT_DAY_REFRESH_SQL,
    restatements.resent_week_refresh: restatements.RESENT_WEEK_REFRESH_SQL,
    restatements.restatement_diff: restatements.RESTATEMENT_DIFF_SQL,
    restatements.daily_count_history: restatements.DAILY_COUNT_HISTORY_SQL,
    restatements.weekly_as_of_run: restatements.WEEKLY_AS_OF_RUN_SQL,
    restatements.stale_weekly_reports: restatements.STALE_WEEKLY_REPORTS_SQL,
    audits.malformed_line_report: audits.MALFORMED_LINE_REPORT_SQL,
    audits.input_file_audit: audits.INPUT_FILE_AUDIT_SQL,
    audits.rollup_header_audit: audits.ROLLUP_HEADER_AUDIT_SQL,
    audits.run_argument_check: audits.RUN_ARGUMENT_CHECK_SQL,
    audits.unlisted_actions: audits.UNLISTED_ACTIONS_SQL,
    audits.daily_quality_report: audits.DAILY_QUALITY_REPORT_SQL,
    audits.late_event_audit: audits.LATE_EVENT_AUDIT_SQL,
    audits.repeated_events: audits.REPEATED_EVENTS_SQL,
    audits.stored_day_reconciliation: audits.STORED_DAY_RECONCILIATION_SQL,
    audits.daily_volume_check: audits.DAILY_VOLUME_CHECK_SQL,
    audits.delivery_size_check: audits.DELIVERY_SIZE_CHECK_SQL,
    audits.premature_weekly_runs: audits.PREMATURE_WEEKLY_RUNS_SQL,
    behaviour.user_sessions: behaviour.USER_SESSIONS_SQL,
    behaviour.action_transitions: behaviour.ACTION_TRANSITIONS_SQL,
    behaviour.crud_funnel: behaviour.CRUD_FUNNEL_SQL,
    behaviour.hourly_load: behaviour.HOURLY_LOAD_SQL,
    behaviour.delete_bursts: behaviour.DELETE_BURSTS_SQL,
    behaviour.lockstep_groups: behaviour.LOCKSTEP_GROUPS_SQL,
    reports.trailing_window_totals: reports.TRAILING_WINDOW_TOTALS_SQL,
    reports.calendar_rollup: reports.CALENDAR_ROLLUP_SQL,
    reports.week_over_week_change: reports.WEEK_OVER_WEEK_CHANGE_SQL,
    reports.weekly_top_users: reports.WEEKLY_TOP_USERS_SQL,
    reports.provider_totals: reports.PROVIDER_TOTALS_SQL,
    reports.daily_spikes: reports.DAILY_SPIKES_SQL,
    reports.trimmed_daily_baseline: reports.TRIMMED_DAILY_BASELINE_SQL,
    engagement.active_users: engagement.ACTIVE_USERS_SQL,
    engagement.weekly_user_flow: engagement.WEEKLY_USER_FLOW_SQL,
    engagement.cohort_retention: engagement.COHORT_RETENTION_SQL,
    engagement.activity_streaks: engagement.ACTIVITY_STREAKS_SQL,
    streams.stream_daily_rollup: rollups.DAILY_ROLLUP_SQL,
    streams.stream_weekly_rollup: rollups.WEEKLY_ROLLUP_ALL_TARGETS_SQL,
    streams.stream_day_replacement: streams.LATEST_DELIVERY_ROLLUP_SQL,
    streams.stream_distinct_hourly_counts: streams.DISTINCT_HOURLY_COUNTS_SQL,
    streams.stream_sessions: streams.SESSION_SPANS_SQL,
    streams.stream_latest_action: streams.LATEST_ACTIONS_SQL,
    streams.stream_closed_day_reports: streams.CLOSED_DAY_BALANCE_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
