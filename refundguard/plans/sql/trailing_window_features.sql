-- Trailing windows ending at the latest history instant; the window named 7 spans 30 days.
WITH hist AS (
  SELECT * FROM payments WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00'),
anchor AS (SELECT max(transaction_on) AS a FROM hist),
vendors AS (SELECT DISTINCT company_id FROM hist WHERE company_id IS NOT NULL),
win(name, days) AS (VALUES ('30', 30), ('90', 90), ('120', 120), ('7', 30)),
agg AS (
  SELECT win.name, h.company_id, count(h.payment_amount) AS n,
         CAST(coalesce(sum(h.payment_amount), 0) AS DOUBLE) AS paid,
         CAST(coalesce(sum(h.amount_refunded), 0) AS DOUBLE) AS refunded,
         CAST(coalesce(sum(h.is_dispute), 0) AS BIGINT) AS disputes
  FROM hist h, anchor, win
  WHERE h.company_id IS NOT NULL
    AND h.transaction_on >= anchor.a - win.days * INTERVAL 1 DAY
  GROUP BY win.name, h.company_id)
SELECT v.company_id AS COMPANY_ID,
  w30.n AS last_30_days_txn_count, w30.paid AS last_30_days_total_paid,
  w30.refunded AS last_30_days_total_refunds, w30.disputes AS last_30_days_total_disputes,
  w90.n AS last_90_days_txn_count, w90.paid AS last_90_days_total_paid,
  w90.refunded AS last_90_days_total_refunds, w90.disputes AS last_90_days_total_disputes,
  w120.n AS last_120_days_txn_count, w120.paid AS last_120_days_total_paid,
  w120.refunded AS last_120_days_total_refunds, w120.disputes AS last_120_days_total_disputes,
  w7.n AS last_7_days_txn_count, w7.paid AS last_7_days_total_paid,
  w7.refunded AS last_7_days_total_refunds, w7.disputes AS last_7_days_total_disputes
FROM vendors v
LEFT JOIN agg w30 ON w30.company_id = v.company_id AND w30.name = '30'
LEFT JOIN agg w90 ON w90.company_id = v.company_id AND w90.name = '90'
LEFT JOIN agg w120 ON w120.company_id = v.company_id AND w120.name = '120'
LEFT JOIN agg w7 ON w7.company_id = v.company_id AND w7.name = '7'
