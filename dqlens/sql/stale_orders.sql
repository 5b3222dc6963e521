-- One row when the newest order date is older than three days before 2024-04-01 00:00.
SELECT most_recent, threshold FROM (
  SELECT CAST(max(order_date) AS TIMESTAMP) AS most_recent,
         TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 3 DAY AS threshold
  FROM raw_orders)
WHERE most_recent < threshold
