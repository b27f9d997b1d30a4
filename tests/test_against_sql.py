"""Every job with reference SQL returns exactly what DuckDB computes from it."""

import pytest

from compare import diff, duckdb_rows, spark_rows
from logsieve import jobs
from logsieve import jobs_sql as sql

CASES = {
    "clean_records": (jobs.clean_records, sql.CLEAN_RECORDS),
    "clean_modified_records": (jobs.clean_modified_records, sql.CLEAN_MODIFIED_RECORDS),
    "bad_records": (jobs.bad_records, sql.BAD_RECORDS),
    "dq_annotate": (jobs.dq_annotate, sql.DQ_ANNOTATE),
    "fill_defaults": (jobs.fill_defaults, sql.FILL_DEFAULTS),
    "drop_null_user_id": (jobs.drop_null_user_id, sql.DROP_NULL_USER_ID),
    "parse_timestamp": (jobs.parse_timestamp, sql.PARSE_TIMESTAMP),
    "dq_run_counts": (jobs.dq_run_counts, sql.DQ_RUN_COUNTS),
    "dq_rule_counts": (jobs.dq_rule_counts, sql.DQ_RULE_COUNTS),
    "dq_daily_rule_counts": (jobs.dq_daily_rule_counts, sql.DQ_DAILY_RULE_COUNTS),
    "dq_duplicate_groups": (jobs.dq_duplicate_groups, sql.DQ_DUPLICATE_GROUPS),
    "filter_region_status": (jobs.filter_region_status, sql.FILTER_REGION_STATUS),
    "count_by_action": (jobs.count_by_action, sql.COUNT_BY_ACTION),
    "daily_action_summary": (jobs.daily_action_summary, sql.DAILY_ACTION_SUMMARY),
    "top_active_users": (jobs.top_active_users, sql.TOP_ACTIVE_USERS),
    "top_k_users": (jobs.top_k_users, sql.TOP_K_USERS),
    "version_usage_stats": (jobs.version_usage_stats, sql.VERSION_USAGE_STATS),
    "region_status_pivot": (jobs.region_status_pivot, sql.REGION_STATUS_PIVOT),
    "region_failure_rate": (jobs.region_failure_rate, sql.REGION_FAILURE_RATE),
    "hourly_activity": (jobs.hourly_activity, sql.HOURLY_ACTIVITY),
    "user_daily_activity": (jobs.user_daily_activity, sql.USER_DAILY_ACTIVITY),
    "report_suite": (jobs.report_suite, sql.REPORT_SUITE),
    "approx_heavy_users": (jobs.approx_heavy_users, sql.APPROX_HEAVY_USERS),
    "shared_ip_user_groups": (jobs.shared_ip_user_groups, sql.SHARED_IP_USER_GROUPS),
    "merge_counts": (jobs.merge_counts, sql.MERGE_COUNTS),
    "snapshot_diff": (jobs.snapshot_diff, sql.SNAPSHOT_DIFF),
    "changed_columns": (jobs.changed_columns, sql.CHANGED_COLUMNS),
    "version_transitions": (jobs.version_transitions, sql.VERSION_TRANSITIONS),
    "merge_upsert": (jobs.merge_upsert, sql.MERGE_UPSERT),
    "merge_newer_wins": (jobs.merge_newer_wins, sql.MERGE_NEWER_WINS),
    "cdc_stamp": (jobs.cdc_stamp, sql.CDC_STAMP),
    "cdc_apply": (jobs.cdc_apply, sql.MERGE_UPSERT),
    "read_json_logs": (jobs.read_json_logs, sql.READ_JSON_LOGS),
    "json_quarantine": (jobs.json_quarantine, sql.JSON_QUARANTINE),
    "json_key_coverage": (jobs.json_key_coverage, sql.JSON_KEY_COVERAGE),
    "sink_parquet_partitioned": (jobs.sink_parquet_partitioned, sql.SINK_PARQUET_PARTITIONED),
    "read_region_partition": (jobs.read_region_partition, sql.READ_REGION_PARTITION),
    "cluster_by_user": (jobs.cluster_by_user, sql.CLEAN_RECORDS),
    "dq_clean_job": (jobs.dq_clean_job, sql.CLEAN_RECORDS),
    "table_overwrite": (jobs.table_overwrite, sql.CLEAN_MODIFIED_RECORDS),
    "table_overwrite_evolve": (jobs.table_overwrite_evolve, sql.TABLE_OVERWRITE_EVOLVE),
    "table_scan_latest": (jobs.table_scan_latest, sql.CLEAN_MODIFIED_RECORDS),
    "clean_logs_load": (jobs.clean_logs_load, sql.CLEAN_RECORDS),
    "dirty_logs_load": (jobs.dirty_logs_load, sql.DIRTY_LOGS_LOAD),
    "log_summary": (jobs.log_summary, sql.LOG_SUMMARY),
    "view_login": (jobs.view_login, sql.VIEW_LOGIN),
    "view_region_in": (jobs.view_region_in, sql.VIEW_REGION_IN),
    "view_failed_status": (jobs.view_failed_status, sql.VIEW_FAILED_STATUS),
    "etl_job": (jobs.etl_job, sql.MERGE_UPSERT),
    "action_variants": (jobs.action_variants, sql.ACTION_VARIANTS),
    "region_hopping_users": (jobs.region_hopping_users, sql.REGION_HOPPING_USERS),
    "user_sessions": (jobs.user_sessions, sql.USER_SESSIONS),
    "version_share_daily": (jobs.version_share_daily, sql.VERSION_SHARE_DAILY),
    "weekly_user_return": (jobs.weekly_user_return, sql.WEEKLY_USER_RETURN),
    "region_failure_alerts": (jobs.region_failure_alerts, sql.REGION_FAILURE_ALERTS),
    "session_report": (jobs.session_report, sql.SESSION_REPORT),
    "session_funnel": (jobs.session_funnel, sql.SESSION_FUNNEL),
    "failed_login_bursts": (jobs.failed_login_bursts, sql.FAILED_LOGIN_BURSTS),
    "new_device_alerts": (jobs.new_device_alerts, sql.NEW_DEVICE_ALERTS),
    "log_history_job": (jobs.log_history_job, sql.LOG_HISTORY),
    "quality_gate_job": (jobs.quality_gate_job, sql.QUALITY_GATE),
    "daily_load_job": (jobs.daily_load_job, sql.DAILY_LOAD),
    "log_summary_history": (jobs.log_summary_history, sql.LOG_SUMMARY_HISTORY),
    "frequent_action_paths": (jobs.frequent_action_paths, sql.FREQUENT_ACTION_PATHS),
    "repair_job": (jobs.repair_job, sql.REPAIR),
    "log_archive_job": (jobs.log_archive_job, sql.CLEAN_RECORDS),
    "overlapping_sessions": (jobs.overlapping_sessions, sql.OVERLAPPING_SESSIONS),
    "last_success_before_failure": (jobs.last_success_before_failure, sql.LAST_SUCCESS_BEFORE_FAILURE),
    "failure_breakdown": (jobs.failure_breakdown, sql.FAILURE_BREAKDOWN),
    "arrival_completeness": (jobs.arrival_completeness, sql.ARRIVAL_COMPLETENESS),
    "user_profiles": (jobs.user_profiles, sql.USER_PROFILES),
    "renamed_merge_job": (jobs.renamed_merge_job, sql.RENAMED_MERGE),
    "backfill_job": (jobs.backfill_job, sql.BACKFILL),
    "erase_users_job": (jobs.erase_users_job, sql.ERASE_USERS),
}
for _rule, _sql in sql.RULE_FAILURES.items():
    CASES[f"dq_{_rule}"] = (getattr(jobs, f"dq_{_rule}"), _sql)


ODD_SUBSET = ["clean_records", "bad_records", "dq_run_counts", "merge_upsert", "read_json_logs", "json_quarantine", "log_history_job",
              "session_report", "session_funnel", "failed_login_bursts", "new_device_alerts", "quality_gate_job",
              "daily_load_job", "log_summary_history", "repair_job", "overlapping_sessions", "last_success_before_failure", "frequent_action_paths",
              "failure_breakdown", "arrival_completeness", "user_profiles", "renamed_merge_job", "backfill_job", "erase_users_job"]


def _check(spark, data, name):
    job, statement = CASES[name]
    df = job(spark, data)
    cols, want = duckdb_rows(statement, data)
    got = spark_rows(df)
    assert df.columns == cols
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """Tables with extra NULLs, repeated rows and repeated keys."""
    _check(spark, f"{data_root}/odd", name)
