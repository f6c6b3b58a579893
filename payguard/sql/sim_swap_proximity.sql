-- Minutes since the latest activation at or before the payment (capped at
-- 1440, -1 without one) and that swap's outage overlap flag.
WITH s AS (
  SELECT account_id, activation_timestamp,
         arg_min(loadshedding_overlap, event_id) AS overlap
  FROM sim_swaps WHERE activation_timestamp IS NOT NULL GROUP BY 1, 2
), c AS (SELECT transaction_id, sender_account_id, "timestamp" FROM {{clean_payments}})
SELECT c.transaction_id,
       CASE WHEN s.activation_timestamp IS NULL THEN -1.0
            ELSE least(1440.0, (epoch_us(c."timestamp") - epoch_us(s.activation_timestamp)) / 60000000.0)
       END AS time_since_sim_swap_minutes,
       CASE WHEN coalesce(s.overlap, false) THEN 1 ELSE 0 END::INT AS is_loadshedding_coincident
FROM c ASOF LEFT JOIN s ON c.sender_account_id = s.account_id
 AND c."timestamp" >= s.activation_timestamp
