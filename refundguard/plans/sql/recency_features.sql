-- Days from the last pre-cutoff payment to 2024-12-01, and days from first to last.
SELECT company_id AS COMPANY_ID,
       CAST(floor(date_diff('microsecond', max(transaction_on), TIMESTAMP '2024-12-01 00:00:00') / 86400000000.0) AS BIGINT) AS days_since_last_txn,
       CAST(floor(date_diff('microsecond', min(transaction_on), max(transaction_on)) / 86400000000.0) AS BIGINT) AS active_days
FROM payments
WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
GROUP BY company_id
