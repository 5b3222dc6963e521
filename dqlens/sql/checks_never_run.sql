-- Configured checks that never ran.
SELECT test_unique_id, table_name, column_name, check_kind FROM dq_checks c
WHERE NOT EXISTS (SELECT 1 FROM dq_issue_log l WHERE l.test_unique_id = c.test_unique_id)
