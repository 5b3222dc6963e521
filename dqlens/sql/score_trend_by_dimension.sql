-- Daily score per dimension over the report window as of 2024-03-31 12:00, 0 without data.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
spine AS (
  SELECT CAST(DATE '2024-03-31' + CAST(1 - k AS INTEGER) AS DATE) AS run_date FROM range(7) AS r(k)
  WHERE DATE '2024-03-31' + CAST(1 - k AS INTEGER) <= (SELECT max(CAST(check_timestamp AS DATE)) FROM src)),
daily AS (
  SELECT run_date, kpi_category,
    100 * avg(CASE WHEN no_of_records <> 0 THEN (no_of_records - no_of_records_failed) / no_of_records END) AS score
  FROM src WHERE run_date BETWEEN DATE '2024-03-26' AND DATE '2024-04-01' GROUP BY ALL),
dims AS (SELECT DISTINCT kpi_category FROM daily)
SELECT s.run_date AS run_time, d.kpi_category AS dq_kpi, coalesce(x.score, 0) AS score
FROM spine s CROSS JOIN dims d
LEFT JOIN daily x ON x.run_date = s.run_date AND x.kpi_category IS NOT DISTINCT FROM d.kpi_category
ORDER BY run_time DESC, dq_kpi NULLS LAST
