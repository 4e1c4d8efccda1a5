-- Monthly payments, paid and refunded amounts, rates and active vendors.
SELECT CAST(date_trunc('month', transaction_on) AS DATE) AS month,
       count(*) AS n_payments,
       CAST(coalesce(sum(payment_amount), 0) AS DOUBLE) AS total_paid,
       CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE) AS total_refunded,
       CAST(coalesce(sum(amount_refunded), 0) AS DOUBLE)
         / CASE WHEN coalesce(sum(payment_amount), 0) = 0 THEN 1.0 ELSE CAST(sum(payment_amount) AS DOUBLE) END AS refund_rate,
       CAST(coalesce(sum(is_dispute), 0) AS BIGINT) AS n_disputes,
       CAST(coalesce(sum(is_dispute), 0) AS DOUBLE) / count(*) AS dispute_rate,
       count(DISTINCT company_id) AS active_vendors
FROM payments WHERE transaction_on IS NOT NULL
GROUP BY 1
