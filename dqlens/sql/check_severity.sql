-- Outcome of every logged execution.
SELECT log_id, test_unique_id, severity, violations,
  CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS outcome
FROM dq_issue_log
