-- Latest-day score per dimension, with changes from the previous day with data.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t)),
m AS (
  SELECT kpi_category, CAST(check_timestamp AS DATE) = (SELECT d FROM t) AS is_t,
    100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END) AS score,
    CAST(round(avg(no_of_records)) AS BIGINT) AS processed,
    CAST(round(avg(no_of_records_failed)) AS BIGINT) AS failed
  FROM src WHERE CAST(check_timestamp AS DATE) IN ((SELECT d FROM t), (SELECT d FROM p))
  GROUP BY ALL),
tm AS (SELECT * FROM m WHERE is_t),
pm AS (SELECT * FROM m WHERE NOT is_t)
SELECT tm.kpi_category AS dq_kpi, coalesce(tm.score, 0) AS dq_score, coalesce(tm.score - pm.score, 0) AS dq_score_delta,
  coalesce(tm.processed, 0) AS rows_processed, coalesce(tm.processed - pm.processed, 0) AS rows_processed_delta,
  coalesce(tm.failed, 0) AS rows_failed, coalesce(tm.failed - pm.failed, 0) AS rows_failed_delta
FROM tm LEFT JOIN pm ON tm.kpi_category = pm.kpi_category
