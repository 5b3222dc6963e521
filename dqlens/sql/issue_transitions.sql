-- New, resolved, worsening, improving and unchanged issues between the last two days with data.
WITH src AS (SELECT DISTINCT * FROM dq_issue_log),
d AS (SELECT DISTINCT CAST(check_timestamp AS DATE) AS d FROM src),
t AS (SELECT max(d) AS d FROM d),
p AS (SELECT max(d) AS d FROM d WHERE d < (SELECT d FROM t)),
m AS (
  SELECT test_unique_id,
    coalesce(bool_or(CAST(check_timestamp AS DATE) = (SELECT d FROM t) AND no_of_records_failed IS DISTINCT FROM 0), false) AS ft,
    coalesce(bool_or(CAST(check_timestamp AS DATE) = (SELECT d FROM p) AND no_of_records_failed IS DISTINCT FROM 0), false) AS fp,
    avg(CASE WHEN CAST(check_timestamp AS DATE) = (SELECT d FROM t) THEN no_of_records_failed END) AS avg_latest,
    avg(CASE WHEN CAST(check_timestamp AS DATE) = (SELECT d FROM p) THEN no_of_records_failed END) AS avg_previous
  FROM src WHERE CAST(check_timestamp AS DATE) IN ((SELECT d FROM t), (SELECT d FROM p))
  GROUP BY test_unique_id)
SELECT test_unique_id,
  CASE WHEN ft AND NOT fp THEN 'new' WHEN fp AND NOT ft THEN 'resolved'
       WHEN avg_latest > avg_previous THEN 'worsening' WHEN avg_latest < avg_previous THEN 'improving'
       ELSE 'unchanged' END AS transition,
  avg_latest, avg_previous
FROM m WHERE ft OR fp
