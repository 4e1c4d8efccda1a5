-- Ledger rows strictly before the ledger's latest instant.
SELECT company_id, ff_id, transaction_on, payment_amount, amount_refunded, is_dispute
FROM payments WHERE transaction_on < (SELECT max(transaction_on) FROM payments)
