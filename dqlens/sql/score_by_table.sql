-- Latest-day score per checked table with its change from the previous day with data.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t)),
tm AS (
  SELECT table_name,
    100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END) AS s
  FROM src WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM t) GROUP BY table_name),
pm AS (
  SELECT table_name,
    100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END) AS s
  FROM src WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM p) GROUP BY table_name)
SELECT tm.table_name, coalesce(tm.s, 0) AS dq_score,
  CASE WHEN pm.s IS NULL THEN 0 ELSE coalesce(tm.s, 0) - pm.s END AS dq_score_delta
FROM tm LEFT JOIN pm USING (table_name)
