-- Tables reachable through relationships from tables failing on the latest day, with fewest hops.
WITH RECURSIVE
edges AS (SELECT DISTINCT parent_table AS src, table_name AS dst FROM dq_checks
          WHERE check_kind = 'relationships' AND parent_table IS NOT NULL),
latest AS (SELECT max(CAST(check_timestamp AS DATE)) AS d FROM dq_issue_log),
sources AS (SELECT DISTINCT table_name AS source_table FROM dq_issue_log
            WHERE CAST(check_timestamp AS DATE) = (SELECT d FROM latest) AND no_of_records_failed IS DISTINCT FROM 0),
nodes AS (SELECT count(*) AS n FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
reach(source_table, table_name, hops) AS (
  SELECT s.source_table, e.dst, 1 FROM sources s JOIN edges e ON s.source_table = e.src
  UNION
  SELECT r.source_table, e.dst, r.hops + 1 FROM reach r JOIN edges e ON r.table_name = e.src
  WHERE r.hops < (SELECT n FROM nodes))
SELECT source_table, table_name, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY source_table, table_name
