-- Non-NULL statuses outside the accepted five, with row counts.
SELECT status, CAST(count(*) AS BIGINT) AS n_records FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
