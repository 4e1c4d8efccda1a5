-- Vendor counts of the training population at cutoff 2024-01-01.
WITH v AS (
  SELECT company_id, count(ff_id) AS n, coalesce(sum(payment_amount), 0) AS paid
  FROM payments
  WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
  GROUP BY company_id),
lab AS (
  SELECT company_id, coalesce(sum(amount_refunded), 0) > 0 AS pos
  FROM payments
  WHERE transaction_on >= TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
  GROUP BY company_id),
scored AS (
  SELECT count(DISTINCT company_id) AS n FROM payments
  WHERE transaction_on < (SELECT max(transaction_on) FROM payments) AND company_id IS NOT NULL)
SELECT count(*) AS with_history,
       count(lab.company_id) AS labelled,
       count(*) FILTER (WHERE lab.pos) AS positive,
       count(*) FILTER (WHERE v.n < 5) AS sparse,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vendor_accounts a WHERE a.company_id = v.company_id)) AS without_account,
       count(*) FILTER (WHERE v.paid = 0) AS zero_paid,
       (SELECT n FROM scored) AS scored
FROM v LEFT JOIN lab USING (company_id)
