-- Latest-day mean stored coverage and tests per column, with changes from the previous day.
WITH src AS (SELECT DISTINCT * FROM test_coverage),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t)),
tm AS (SELECT avg(coverage_pct) AS cov, avg(test_to_column_ratio) AS r, count(*) AS n FROM src
       WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM t)),
pm AS (SELECT avg(coverage_pct) AS cov, avg(test_to_column_ratio) AS r FROM src
       WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM p))
SELECT tm.cov AS test_coverage, coalesce(tm.cov - pm.cov, 0) AS test_coverage_delta,
  tm.r AS test_to_column, coalesce(tm.r - pm.r, 0) AS test_to_column_delta
FROM tm, pm WHERE tm.n > 0
