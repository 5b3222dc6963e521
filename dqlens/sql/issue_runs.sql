-- Status and newest-first run number of every distinct execution.
SELECT log_id, test_unique_id, check_timestamp,
  CAST(CASE WHEN no_of_records_failed = 0 THEN 0 ELSE 1 END AS INTEGER) AS status,
  CAST(row_number() OVER (PARTITION BY test_unique_id ORDER BY check_timestamp DESC, log_id DESC) AS INTEGER) AS run_number
FROM (SELECT DISTINCT * FROM dq_issue_log)
