-- One quality-metric row per distinct logged execution.
SELECT log_id, check_timestamp AS run_time, run_date, kpi_category AS dq_dimension,
  no_of_records AS rows_processed, no_of_records_failed AS rows_failed
FROM (SELECT DISTINCT * FROM dq_issue_log)
