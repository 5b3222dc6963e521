-- Executions logged more than 24 hours after they ran.
SELECT log_id, test_unique_id, check_timestamp, ingested_at,
  epoch_us(ingested_at - check_timestamp) / 3600000000.0 AS lateness_hours
FROM (SELECT DISTINCT * FROM dq_issue_log)
WHERE ingested_at > check_timestamp + INTERVAL 24 HOUR
