-- Accounts of each device's live session (30 idle days end a session).
WITH c AS (SELECT transaction_id, sender_account_id, sender_device_id AS d, "timestamp" AS t
           FROM {{clean_payments}} WHERE sender_device_id IS NOT NULL),
m AS (SELECT max("timestamp") AS at FROM {{clean_payments}}),
g AS (SELECT *, lag(t) OVER (PARTITION BY d ORDER BY t, transaction_id) AS prev FROM c),
s AS (SELECT d, max(t) AS start FROM g WHERE prev IS NULL OR t - prev > INTERVAL 30 DAY GROUP BY d),
l AS (SELECT d, max(t) AS last_seen FROM c GROUP BY d)
SELECT s.d AS sender_device_id, list_sort(list(DISTINCT c.sender_account_id)) AS accounts,
       count(DISTINCT c.sender_account_id) AS n_accounts, s.start AS session_start, l.last_seen
FROM s JOIN l USING (d) JOIN c ON c.d = s.d AND c.t >= s.start, m
WHERE m.at - l.last_seen <= INTERVAL 30 DAY
GROUP BY s.d, s.start, l.last_seen
