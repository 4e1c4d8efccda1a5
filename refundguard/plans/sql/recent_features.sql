-- Count, paid, refunded and ratio over the 90 days before 2024-12-01, within history.
WITH hist AS (
  SELECT * FROM payments
  WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL),
vendors AS (SELECT DISTINCT company_id FROM hist),
w AS (
  SELECT company_id, count(ff_id) AS n,
         CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS paid,
         CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE) AS refunded
  FROM hist
  WHERE transaction_on >= TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 90 DAY
  GROUP BY company_id)
SELECT v.company_id AS COMPANY_ID, w.n AS recent_txns, w.paid AS recent_total_paid,
       w.refunded AS recent_refunds,
       w.refunded / CASE WHEN w.paid = 0 THEN 1.0 ELSE w.paid END AS recent_refund_ratio
FROM vendors v LEFT JOIN w USING (company_id)
