-- Current failing streak per check.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
r AS (
  SELECT test_unique_id, check_timestamp, log_id, no_of_records_failed IS DISTINCT FROM 0 AS fail,
    row_number() OVER (PARTITION BY test_unique_id ORDER BY check_timestamp DESC, log_id DESC) AS rn
  FROM src),
firstpass AS (SELECT test_unique_id, min(rn) FILTER (WHERE NOT fail) AS fp, count(*) AS n, max(check_timestamp) AS last_run_at
              FROM r GROUP BY test_unique_id),
k AS (SELECT test_unique_id, coalesce(fp - 1, n) AS len, last_run_at FROM firstpass)
SELECT k.test_unique_id, CAST(k.len AS BIGINT) AS streak_length, r.check_timestamp AS streak_started_at, k.last_run_at
FROM k LEFT JOIN r ON r.test_unique_id = k.test_unique_id AND r.rn = k.len
