-- Counts and sums of the sender's earlier payments in [t - w, t].
WITH c AS (SELECT transaction_id, sender_account_id, "timestamp" AS t, amount_zar FROM {{clean_payments}})
SELECT p.transaction_id,
  count(q.transaction_id) FILTER (WHERE q.t >= p.t - INTERVAL 5 MINUTE) AS tx_count_5min,
  count(q.transaction_id) FILTER (WHERE q.t >= p.t - INTERVAL 1 HOUR) AS tx_count_1hr,
  count(q.transaction_id) FILTER (WHERE q.t >= p.t - INTERVAL 24 HOUR) AS tx_count_24hr,
  count(q.transaction_id) AS tx_count_7day,
  coalesce(sum(q.amount_zar) FILTER (WHERE q.t >= p.t - INTERVAL 1 HOUR), 0)::DECIMAL(18,2) AS amount_sum_1hr,
  coalesce(sum(q.amount_zar) FILTER (WHERE q.t >= p.t - INTERVAL 24 HOUR), 0)::DECIMAL(18,2) AS amount_sum_24hr
FROM c p LEFT JOIN c q ON p.sender_account_id = q.sender_account_id
 AND q.t >= p.t - INTERVAL 7 DAY AND (q.t < p.t OR (q.t = p.t AND q.transaction_id < p.transaction_id))
GROUP BY p.transaction_id
