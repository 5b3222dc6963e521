-- Stacked (table_name, id) of the three raw shop tables where the id is zero or negative.
SELECT table_name, id FROM (
  SELECT 'raw_customers' AS table_name, id FROM raw_customers
  UNION ALL SELECT 'raw_orders', id FROM raw_orders
  UNION ALL SELECT 'raw_payments', id FROM raw_payments)
WHERE id <= 0
