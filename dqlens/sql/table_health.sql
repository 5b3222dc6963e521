-- Per checked table on the latest day with data: executions, failures, warnings and score.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
t AS (SELECT max(CAST(check_timestamp AS DATE)) AS d FROM src),
r AS (
  SELECT table_name, no_of_records, no_of_records_failed,
    CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS outcome
  FROM src WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM t))
SELECT table_name, CAST(count(*) AS BIGINT) AS executions,
  CAST(count(*) FILTER (WHERE outcome = 'fail') AS BIGINT) AS failures,
  CAST(count(*) FILTER (WHERE outcome = 'warn') AS BIGINT) AS warnings,
  coalesce(100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END), 0) AS dq_score
FROM r GROUP BY table_name
