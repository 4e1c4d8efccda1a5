-- Refund flag of each vendor with a row at or after 2024-01-01.
SELECT company_id AS COMPANY_ID,
       CAST(coalesce(sum(amount_refunded), 0) > 0 AS INTEGER) AS refund_flag
FROM payments
WHERE transaction_on >= TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
GROUP BY company_id
