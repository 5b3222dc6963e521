-- Rows breaking each payment rule over the whole export, and rows seen.
WITH p AS (SELECT * FROM raw_payments),
dup AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT id, count(*) AS n FROM p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
seen AS (SELECT count(*) AS n FROM p)
SELECT 'order_id_not_null' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failed, CAST((SELECT n FROM seen) AS BIGINT) AS rows_seen FROM p
UNION ALL SELECT 'amount_not_null', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT), CAST((SELECT n FROM seen) AS BIGINT) FROM p
UNION ALL SELECT 'method_accepted', CAST(count(*) FILTER (WHERE payment_method IS NOT NULL AND payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')) AS BIGINT), CAST((SELECT n FROM seen) AS BIGINT) FROM p
UNION ALL SELECT 'amount_not_negative', CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT), CAST((SELECT n FROM seen) AS BIGINT) FROM p
UNION ALL SELECT 'id_unique', CAST((SELECT n FROM dup) AS BIGINT), CAST((SELECT n FROM seen) AS BIGINT)
