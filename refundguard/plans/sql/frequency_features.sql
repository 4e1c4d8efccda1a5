-- Transaction count, inclusive active period and transactions per 30 days.
WITH v AS (
  SELECT company_id, count(ff_id) AS n,
         CAST(floor(date_diff('microsecond', min(transaction_on), max(transaction_on)) / 86400000000.0) AS BIGINT) + 1 AS period
  FROM payments
  WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
  GROUP BY company_id)
SELECT company_id AS COMPANY_ID, n AS total_txns, period AS txn_period_days,
       n / (period / 30.0) AS txns_per_month
FROM v
