-- The first five vendors of the transaction feature table in key order.
SELECT * FROM (
SELECT l.*,
  r.days_since_last_txn, r.active_days,
  f.total_txns, f.txn_period_days, f.txns_per_month,
  c.recent_txns, c.recent_total_paid, c.recent_refunds, c.recent_refund_ratio,
  t.* EXCLUDE (COMPANY_ID)
FROM (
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
) l
LEFT JOIN (
  SELECT company_id AS COMPANY_ID,
         CAST(floor(date_diff('microsecond', max(transaction_on), TIMESTAMP '2024-12-01 00:00:00') / 86400000000.0) AS BIGINT) AS days_since_last_txn,
         CAST(floor(date_diff('microsecond', min(transaction_on), max(transaction_on)) / 86400000000.0) AS BIGINT) AS active_days
  FROM payments
  WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
  GROUP BY company_id
) r USING (COMPANY_ID)
LEFT JOIN (
  WITH v AS (
    SELECT company_id, count(ff_id) AS n,
           CAST(floor(date_diff('microsecond', min(transaction_on), max(transaction_on)) / 86400000000.0) AS BIGINT) + 1 AS period
    FROM payments
    WHERE transaction_on < TIMESTAMP '2024-01-01 00:00:00' AND company_id IS NOT NULL
    GROUP BY company_id)
  SELECT company_id AS COMPANY_ID, n AS total_txns, period AS txn_period_days,
         n / (period / 30.0) AS txns_per_month
  FROM v
) f USING (COMPANY_ID)
LEFT JOIN (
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
) c USING (COMPANY_ID)
LEFT JOIN (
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
) t USING (COMPANY_ID)
) ORDER BY COMPANY_ID LIMIT 5
