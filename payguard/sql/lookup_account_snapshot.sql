-- The sender's latest snapshot written in [t - 24h, t].
WITH s AS (SELECT DISTINCT * FROM account_snapshots),
c AS (SELECT transaction_id, sender_account_id, "timestamp" AS t FROM {{clean_payments}}),
m AS (
  SELECT c.transaction_id, s.computed_at, s.device_change_24h, s.new_device_first_tx,
         s.days_since_account_open, s.prior_fraud_alerts_30d,
         row_number() OVER (PARTITION BY c.transaction_id
           ORDER BY s.computed_at DESC, s.tx_count_7day DESC, s.amount_sum_7day DESC) AS rn
  FROM c JOIN s ON s.account_id = c.sender_account_id AND s.computed_at <= c.t
   AND s.computed_at >= c.t - INTERVAL 24 HOUR
)
SELECT c.transaction_id, m.transaction_id IS NOT NULL AS found, m.computed_at, m.device_change_24h,
       m.new_device_first_tx, m.days_since_account_open, m.prior_fraud_alerts_30d
FROM c LEFT JOIN m ON m.transaction_id = c.transaction_id AND m.rn = 1
