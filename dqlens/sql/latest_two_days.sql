-- Distinct executions of the latest and previous day with data, labelled.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t))
SELECT log_id, test_unique_id, CAST(check_timestamp AS DATE) AS run_date,
  CASE WHEN CAST(check_timestamp AS DATE) = (SELECT d FROM t) THEN 'latest' ELSE 'previous' END AS day_label
FROM src WHERE CAST(check_timestamp AS DATE) IN ((SELECT d FROM t), (SELECT d FROM p))
