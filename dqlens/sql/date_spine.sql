-- Report-window dates as of 2024-03-31 12:00, cut at the latest day with data.
SELECT CAST(DATE '2024-03-31' + CAST(1 - k AS INTEGER) AS DATE) AS run_date FROM range(7) AS r(k)
WHERE DATE '2024-03-31' + CAST(1 - k AS INTEGER) <= (SELECT max(CAST(check_timestamp AS DATE)) FROM dq_issue_log)
