-- The 100 newest distinct executions over non-empty relations, newest first.
SELECT * FROM (SELECT DISTINCT * FROM dq_issue_log) WHERE no_of_records <> 0
ORDER BY check_timestamp DESC, log_id DESC LIMIT 100
