-- Start, end, checks run and checks failing per run.
SELECT run_id, min(check_timestamp) AS started_at, max(check_timestamp) AS ended_at,
  CAST(count(DISTINCT test_unique_id) AS BIGINT) AS checks_run,
  CAST(count(DISTINCT CASE WHEN no_of_records_failed = 0 THEN NULL ELSE test_unique_id END) AS BIGINT) AS checks_failed
FROM dq_issue_log GROUP BY run_id
