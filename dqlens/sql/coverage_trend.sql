-- Daily mean stored coverage over the report window as of 2024-03-31 12:00 against target 30.
WITH src AS (SELECT DISTINCT * FROM test_coverage),
spine AS (
  SELECT CAST(DATE '2024-03-31' + CAST(1 - k AS INTEGER) AS DATE) AS run_date FROM range(7) AS r(k)
  WHERE DATE '2024-03-31' + CAST(1 - k AS INTEGER) <= (SELECT max(CAST(check_timestamp AS DATE)) FROM src)),
daily AS (SELECT CAST(check_timestamp AS DATE) AS run_date, avg(coverage_pct) AS cov FROM src GROUP BY 1)
SELECT s.run_date AS run_time, coalesce(d.cov, 0) AS test_coverage, 30.0 AS target
FROM spine s LEFT JOIN daily d USING (run_date) ORDER BY run_time DESC
