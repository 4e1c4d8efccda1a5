-- Mean refund rate over every scoring-table row (fan-out copies counted).
WITH hist AS (
  SELECT * FROM payments
  WHERE transaction_on < (SELECT max(transaction_on) FROM payments) AND company_id IS NOT NULL),
v AS (
  SELECT company_id,
         CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE)
           / CASE WHEN coalesce(sum(payment_amount), 0) = 0 THEN 1.0 ELSE CAST(sum(payment_amount) AS DOUBLE) END AS refund_rate
  FROM hist GROUP BY company_id)
SELECT count(*) AS n_rows, avg(v.refund_rate) AS global_refund_rate
FROM v LEFT JOIN vendor_accounts a ON a.company_id = v.company_id
