-- Distinct devices among the sender's earlier payments in [t - 24h, t].
WITH c AS (SELECT transaction_id, sender_account_id, sender_device_id AS d, "timestamp" AS t FROM {{clean_payments}})
SELECT p.transaction_id, count(DISTINCT q.d) AS unique_devices_24hr
FROM c p LEFT JOIN c q ON p.sender_account_id = q.sender_account_id
 AND q.t >= p.t - INTERVAL 24 HOUR AND (q.t < p.t OR (q.t = p.t AND q.transaction_id < p.transaction_id))
GROUP BY p.transaction_id
