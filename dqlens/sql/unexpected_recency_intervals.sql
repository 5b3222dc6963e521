-- Non-NULL recency intervals outside 1, 2, 3 and 7, with row counts.
SELECT recency_interval, CAST(count(*) AS BIGINT) AS n_records FROM dq_checks
WHERE recency_interval IS NOT NULL AND recency_interval NOT IN (1, 2, 3, 7)
GROUP BY recency_interval
