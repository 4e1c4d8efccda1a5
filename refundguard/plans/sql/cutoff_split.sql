-- Timed ledger rows tagged past or future at 2024-01-01.
SELECT company_id, ff_id, transaction_on, payment_amount, amount_refunded, is_dispute,
       CASE WHEN transaction_on < TIMESTAMP '2024-01-01 00:00:00' THEN 'past' ELSE 'future' END AS side
FROM payments WHERE transaction_on IS NOT NULL
