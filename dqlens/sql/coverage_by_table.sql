-- Latest-day mean stored coverage per table with its change from the previous day with data.
WITH src AS (SELECT DISTINCT * FROM test_coverage),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t)),
tm AS (SELECT table_name, avg(coverage_pct) AS cov, avg(test_to_column_ratio) AS r FROM src
       WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM t) GROUP BY table_name),
pm AS (SELECT table_name, avg(coverage_pct) AS cov FROM src
       WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM p) GROUP BY table_name)
SELECT tm.table_name, tm.cov AS test_coverage, coalesce(tm.cov - pm.cov, 0) AS test_coverage_delta, tm.r AS test_to_column
FROM tm LEFT JOIN pm USING (table_name)
