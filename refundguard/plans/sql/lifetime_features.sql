-- Lifetime vendor features before the 2024-01-01 cutoff.
SELECT company_id AS COMPANY_ID,
       count(ff_id) AS num_transactions,
       CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS total_payment_usd,
       CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE) AS total_refunded_usd,
       CAST(sum(payment_amount) AS DOUBLE) / count(payment_amount) AS avg_payment,
       CAST(max(payment_amount) AS DOUBLE) AS max_payment,
       count(*) FILTER (WHERE amount_refunded > 0) AS num_refunds,
       CAST(coalesce(sum(is_dispute), 0) AS BIGINT) AS num_disputes,
       CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE)
         / CASE WHEN coalesce(sum(payment_amount), 0) = 0 THEN 1.0
                ELSE CAST(sum(payment_amount) AS DOUBLE) END AS refund_rate
FROM payments
WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
GROUP BY company_id
