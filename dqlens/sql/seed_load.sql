-- Rows stored per raw shop table.
SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_stored FROM raw_customers
UNION ALL SELECT 'raw_orders', CAST(count(*) AS BIGINT) FROM raw_orders
UNION ALL SELECT 'raw_payments', CAST(count(*) AS BIGINT) FROM raw_payments
