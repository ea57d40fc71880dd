"""Every report and job with an exact definition, compared with its reference SQL."""

from __future__ import annotations

import pytest

from activity_engine.plans import job_sql, jobs, report_sql, reports
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "recent_events": (reports.recent_events, report_sql.RECENT_EVENTS_SQL),
    "calendar_columns": (reports.calendar_columns, report_sql.CALENDAR_COLUMNS_SQL),
    "daily_active_users": (reports.daily_active_users, report_sql.DAILY_ACTIVE_USERS_SQL),
    "monthly_active_users": (reports.monthly_active_users, report_sql.MONTHLY_ACTIVE_USERS_SQL),
    "dau_preview": (reports.dau_preview, report_sql.DAU_PREVIEW_SQL),
    "weekly_active_users": (reports.weekly_active_users, report_sql.WEEKLY_ACTIVE_USERS_SQL),
    "rolling_monthly_active_users": (reports.rolling_monthly_active_users, report_sql.ROLLING_MONTHLY_ACTIVE_USERS_SQL),
    "dau_by_country": (reports.dau_by_country, report_sql.DAU_BY_COUNTRY_SQL),
    "mau_by_subscription": (reports.mau_by_subscription, report_sql.MAU_BY_SUBSCRIPTION_SQL),
    "dau_by_app_version": (reports.dau_by_app_version, report_sql.DAU_BY_APP_VERSION_SQL),
    "dau_mau_stickiness": (reports.dau_mau_stickiness, report_sql.DAU_MAU_STICKINESS_SQL),
    "new_vs_returning_daily": (reports.new_vs_returning_daily, report_sql.NEW_VS_RETURNING_DAILY_SQL),
    "daily_action_mix": (reports.daily_action_mix, report_sql.DAILY_ACTION_MIX_SQL),
    "monthly_retention_cohorts": (reports.monthly_retention_cohorts, report_sql.MONTHLY_RETENTION_COHORTS_SQL),
    "event_gaps": (reports.event_gaps, report_sql.EVENT_GAPS_SQL),
    "sessionize": (reports.sessionize, report_sql.SESSIONIZE_SQL),
    "session_metrics": (reports.session_metrics, report_sql.SESSION_METRICS_SQL),
    "user_session_metrics": (reports.user_session_metrics, report_sql.USER_SESSION_METRICS_SQL),
    "session_table": (reports.session_table, report_sql.SESSION_TABLE_SQL),
    "peak_concurrent_sessions": (reports.peak_concurrent_sessions, report_sql.PEAK_CONCURRENT_SESSIONS_SQL),
    "session_action_funnel": (reports.session_action_funnel, report_sql.SESSION_ACTION_FUNNEL_SQL),
    "page_transitions": (reports.page_transitions, report_sql.PAGE_TRANSITIONS_SQL),
    "sessions_per_day": (reports.sessions_per_day, report_sql.SESSIONS_PER_DAY_SQL),
    "session_metrics_by_device": (reports.session_metrics_by_device, report_sql.SESSION_METRICS_BY_DEVICE_SQL),
    "session_length_histogram": (reports.session_length_histogram, report_sql.SESSION_LENGTH_HISTOGRAM_SQL),
    "user_activity_summary": (reports.user_activity_summary, report_sql.USER_ACTIVITY_SUMMARY_SQL),
    "session_duration_percentiles": (reports.session_duration_percentiles, report_sql.SESSION_DURATION_PERCENTILES_SQL),
    "key_frequencies": (reports.key_frequencies, report_sql.KEY_FREQUENCIES_SQL),
    "top_keys": (reports.top_keys, report_sql.TOP_KEYS_SQL),
    "hot_keys": (reports.hot_keys, report_sql.HOT_KEYS_SQL),
    "hot_pages": (reports.hot_pages, report_sql.HOT_PAGES_SQL),
    "latest_user_profile": (reports.latest_user_profile, report_sql.LATEST_USER_PROFILE_SQL),
    "user_profile_history": (reports.user_profile_history, report_sql.USER_PROFILE_HISTORY_SQL),
    "subscription_changes": (reports.subscription_changes, report_sql.SUBSCRIPTION_CHANGES_SQL),
    "profile_merge_upsert": (reports.profile_merge_upsert, report_sql.PROFILE_MERGE_UPSERT_SQL),
    "enrich_events_latest_profile": (reports.enrich_events_latest_profile, report_sql.ENRICH_EVENTS_LATEST_PROFILE_SQL),
    "events_with_profile_as_of": (reports.events_with_profile_as_of, report_sql.EVENTS_WITH_PROFILE_AS_OF_SQL),
    "metadata_duplicate_keys": (reports.metadata_duplicate_keys, report_sql.METADATA_DUPLICATE_KEYS_SQL),
    "orphan_events": (reports.orphan_events, report_sql.ORPHAN_EVENTS_SQL),
    "idle_users": (reports.idle_users, report_sql.IDLE_USERS_SQL),
    "join_date_after_first_event": (reports.join_date_after_first_event, report_sql.JOIN_DATE_AFTER_FIRST_EVENT_SQL),
    "dedupe_interactions": (reports.dedupe_interactions, report_sql.DEDUPE_INTERACTIONS_SQL),
    "redelivered_events": (reports.redelivered_events, report_sql.REDELIVERED_EVENTS_SQL),
    "late_arrivals": (reports.late_arrivals, report_sql.LATE_ARRIVALS_SQL),
    "clock_outliers": (reports.clock_outliers, report_sql.CLOCK_OUTLIERS_SQL),
    "column_null_profile": (reports.column_null_profile, report_sql.COLUMN_NULL_PROFILE_SQL),
    "top_pages_daily": (reports.top_pages_daily, report_sql.TOP_PAGES_DAILY_SQL),
    "page_dwell_time": (reports.page_dwell_time, report_sql.PAGE_DWELL_TIME_SQL),
    "parse_interaction_csv": (jobs.parse_interaction_csv, job_sql.PARSE_INTERACTION_CSV_SQL),
    "parse_metadata_csv": (jobs.parse_metadata_csv, job_sql.PARSE_METADATA_CSV_SQL),
    "csv_quarantine": (jobs.csv_quarantine, job_sql.CSV_QUARANTINE_SQL),
    "csv_validation_report": (jobs.csv_validation_report, job_sql.CSV_VALIDATION_REPORT_SQL),
    "csv_to_parquet_interactions": (jobs.csv_to_parquet_interactions, job_sql.CSV_TO_PARQUET_INTERACTIONS_SQL),
    "csv_export_roundtrip": (jobs.csv_export_roundtrip, job_sql.CSV_EXPORT_ROUNDTRIP_SQL),
    "interactions_daily_partitioned_write": (jobs.interactions_daily_partitioned_write, job_sql.INTERACTIONS_DAILY_PARTITIONED_WRITE_SQL),
    "convert_datasets_job": (jobs.convert_datasets_job, job_sql.CONVERT_DATASETS_JOB_SQL),
    "active_users_job": (jobs.active_users_job, job_sql.ACTIVE_USERS_JOB_SQL),
    "session_metrics_job": (jobs.session_metrics_job, job_sql.SESSION_METRICS_JOB_SQL),
    "session_metrics_parquet_job": (jobs.session_metrics_parquet_job, report_sql.USER_SESSION_METRICS_SQL),
    "overactive_accounts_job": (jobs.overactive_accounts_job, job_sql.OVERACTIVE_ACCOUNTS_JOB_SQL),
    "repair_user_ids_job": (jobs.repair_user_ids_job, job_sql.REPAIR_USER_IDS_JOB_SQL),
    "skew_join_job": (jobs.skew_join_job, report_sql.SKEW_JOIN_SQL),
    "skew_join_optimized_job": (jobs.skew_join_optimized_job, report_sql.SKEW_JOIN_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def cons():
    return {f: duck(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, cons, name, folder):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, data_dir(folder)), cons[folder], sql)
