-- One alert per failing execution of an error-severity check.
SELECT DISTINCT log_id, test_unique_id, table_name, check_timestamp, no_of_records_failed FROM dq_issue_log
WHERE no_of_records_failed IS DISTINCT FROM 0 AND (severity = 'error' OR severity IS NULL)
