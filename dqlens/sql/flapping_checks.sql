-- Checks switching between pass and fail across consecutive executions.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
r AS (
  SELECT test_unique_id, no_of_records_failed IS DISTINCT FROM 0 AS fail,
    lag(no_of_records_failed IS DISTINCT FROM 0) OVER (PARTITION BY test_unique_id ORDER BY check_timestamp, log_id) AS prev
  FROM src),
m AS (SELECT test_unique_id, count(*) AS executions, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> fail) AS flips
      FROM r GROUP BY test_unique_id)
SELECT test_unique_id, CAST(executions AS BIGINT) AS executions, CAST(flips AS BIGINT) AS flips,
  CAST(flips AS DOUBLE) / (executions - 1) AS flip_rate
FROM m WHERE flips >= 1
