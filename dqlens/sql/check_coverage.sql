-- Coverage per catalogue snapshot run.
WITH cols AS (
  SELECT DISTINCT run_id, lower(trim(table_name)) AS t, lower(trim(column_name)) AS c FROM dq_column_catalog),
snap AS (SELECT run_id, min(check_timestamp) AS check_timestamp FROM dq_column_catalog GROUP BY run_id),
ncols AS (SELECT run_id, count(*) AS n FROM cols GROUP BY run_id),
named AS (
  SELECT DISTINCT l.run_id, lower(trim(l.table_name)) AS t, lower(trim(l.column_name)) AS c, l.test_unique_id
  FROM dq_issue_log l WHERE l.column_name IS NOT NULL),
matched AS (SELECT n.* FROM named n JOIN cols USING (run_id, t, c)),
per_run AS (
  SELECT run_id, count(DISTINCT (t, c)) AS covered, count(DISTINCT test_unique_id) AS checks FROM matched GROUP BY run_id)
SELECT s.run_id, s.check_timestamp,
  100.0 * coalesce(p.covered, 0) / n.n AS coverage_pct,
  CAST(coalesce(p.checks, 0) AS DOUBLE) / n.n AS test_to_column_ratio
FROM snap s JOIN ncols n USING (run_id) LEFT JOIN per_run p USING (run_id)
