-- Daily executions, failures and failed records per dimension, rows over 48 hours late dropped.
SELECT run_date, kpi_category, CAST(count(*) AS BIGINT) AS executions,
  CAST(count(*) FILTER (WHERE no_of_records_failed IS DISTINCT FROM 0) AS BIGINT) AS failing,
  CAST(coalesce(sum(no_of_records_failed), 0) AS BIGINT) AS rows_failed
FROM (SELECT DISTINCT * FROM dq_issue_log)
WHERE ingested_at - check_timestamp <= INTERVAL 48 HOUR
GROUP BY run_date, kpi_category
