-- Trailing-hour count against the sender's mean payments per active day.
WITH c AS (SELECT transaction_id, sender_account_id, "timestamp" AS t FROM {{clean_payments}}),
b AS (SELECT sender_account_id, count(*) / count(DISTINCT (t AT TIME ZONE 'UTC')::DATE) AS baseline
      FROM c GROUP BY 1)
SELECT v.transaction_id, v.velocity_1h / (b.baseline / 24 + 0.1) AS velocity_spike_ratio
FROM {{rolling_velocity}} v JOIN c USING (transaction_id) JOIN b USING (sender_account_id)
