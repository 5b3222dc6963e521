-- Daily score and executions per dimension over every distinct execution, late ones included.
SELECT run_date, kpi_category,
  100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END) AS score,
  CAST(count(*) AS BIGINT) AS executions
FROM (SELECT DISTINCT * FROM dq_issue_log) GROUP BY run_date, kpi_category
