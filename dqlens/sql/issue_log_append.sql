-- The history after appending every run's batch: one row per distinct log_id.
SELECT DISTINCT log_id, run_id, run_date, check_timestamp, ingested_at, test_unique_id, table_name, column_name,
  check_kind, severity, kpi_category, dq_issue_type, no_of_records, no_of_records_failed, violations
FROM dq_issue_log
