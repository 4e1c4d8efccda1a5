-- Rows with a time, and the earliest and latest time of the ledger.
SELECT count(transaction_on) AS n_rows, min(transaction_on) AS first_transaction_on,
       max(transaction_on) AS last_transaction_on
FROM payments
