-- Columns of each table's latest snapshot that no column-level check names.
WITH cat AS (
  SELECT lower(trim(table_name)) AS table_name, lower(trim(column_name)) AS column_name, data_type, check_timestamp
  FROM dq_column_catalog),
latest AS (SELECT table_name, max(check_timestamp) AS ts FROM cat GROUP BY table_name),
cur AS (SELECT cat.* FROM cat JOIN latest ON cat.table_name = latest.table_name AND cat.check_timestamp = latest.ts),
chk AS (SELECT DISTINCT lower(trim(table_name)) AS table_name, lower(trim(column_name)) AS column_name
        FROM dq_checks WHERE column_name IS NOT NULL)
SELECT table_name, column_name, min(data_type) AS data_type FROM cur
WHERE NOT EXISTS (SELECT 1 FROM chk WHERE chk.table_name = cur.table_name AND chk.column_name = cur.column_name)
GROUP BY table_name, column_name
