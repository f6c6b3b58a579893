-- An outage under way or starting within two hours, earliest start first.
WITH o AS (SELECT DISTINCT * FROM outages),
c AS (SELECT transaction_id, sender_province, "timestamp" AS t FROM {{clean_payments}}),
m AS (
  SELECT c.transaction_id, o.stage, o.start_time, o.end_time,
         row_number() OVER (PARTITION BY c.transaction_id ORDER BY o.start_time, o.stage DESC, o.end_time DESC) AS rn
  FROM c JOIN o ON o.province_code = c.sender_province AND o.start_time <= c.t + INTERVAL 2 HOUR
   AND o.end_time >= c.t
)
SELECT c.transaction_id, m.transaction_id IS NOT NULL AS found, m.stage, m.start_time, m.end_time
FROM c LEFT JOIN m ON m.transaction_id = c.transaction_id AND m.rn = 1
