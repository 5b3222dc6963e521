-- Payment ids held by two or more rows, with their row counts.
SELECT id, CAST(count(*) AS BIGINT) AS n_records
FROM raw_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
