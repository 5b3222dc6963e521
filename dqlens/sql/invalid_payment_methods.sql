-- Non-NULL payment methods outside the four listed, with row counts.
SELECT payment_method, CAST(count(*) AS BIGINT) AS n_records FROM raw_payments
WHERE payment_method IS NOT NULL AND payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card')
GROUP BY payment_method
