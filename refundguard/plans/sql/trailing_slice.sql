-- History rows within 90 days of the latest history instant.
WITH hist AS (SELECT * FROM payments WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00')
SELECT company_id, ff_id, transaction_on, payment_amount, amount_refunded, is_dispute
FROM hist WHERE transaction_on >= (SELECT max(transaction_on) FROM hist) - INTERVAL 90 DAY
