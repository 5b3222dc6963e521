-- Executions, failing executions and failed records per day and check kind.
SELECT run_date, check_kind, CAST(count(*) AS BIGINT) AS executions,
  CAST(count(*) FILTER (WHERE no_of_records_failed IS DISTINCT FROM 0) AS BIGINT) AS failing,
  CAST(coalesce(sum(no_of_records_failed), 0) AS BIGINT) AS rows_failed
FROM (SELECT DISTINCT * FROM dq_issue_log) GROUP BY run_date, check_kind
