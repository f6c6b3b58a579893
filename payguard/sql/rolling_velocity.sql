-- Payments of the sender in (t - 1h, t] up to and including this one.
WITH c AS (SELECT transaction_id, sender_account_id, "timestamp" AS t FROM {{clean_payments}})
SELECT p.transaction_id, count(*) AS velocity_1h
FROM c p JOIN c q ON p.sender_account_id = q.sender_account_id
 AND q.t > p.t - INTERVAL 1 HOUR AND (q.t < p.t OR (q.t = p.t AND q.transaction_id <= p.transaction_id))
GROUP BY p.transaction_id
