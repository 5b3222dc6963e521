-- Checked tables without an execution in the 24 hours before 2024-03-31 23:59:59.
WITH tables AS (SELECT DISTINCT table_name FROM dq_checks),
last AS (SELECT table_name, max(check_timestamp) AS last_checked_at FROM dq_issue_log GROUP BY table_name)
SELECT t.table_name, l.last_checked_at FROM tables t LEFT JOIN last l USING (table_name)
WHERE l.last_checked_at IS NULL OR l.last_checked_at < TIMESTAMP '2024-03-31 23:59:59' - INTERVAL 24 HOUR
