-- The covering outage of the sender's province with the earliest start,
-- then highest stage, then latest end.
WITH o AS (SELECT DISTINCT * FROM outages),
c AS (SELECT transaction_id, sender_province, "timestamp" AS t FROM {{clean_payments}}),
m AS (
  SELECT c.transaction_id, o.stage, o.start_time, o.end_time,
         row_number() OVER (PARTITION BY c.transaction_id ORDER BY o.start_time, o.stage DESC, o.end_time DESC) AS rn
  FROM c JOIN o ON o.province_code = c.sender_province AND o.start_time <= c.t AND c.t <= o.end_time
)
SELECT c.transaction_id, m.transaction_id IS NOT NULL AS active, m.stage,
       (epoch_us(m.end_time) - epoch_us(m.start_time)) / 60000000.0 AS duration_minutes
FROM c LEFT JOIN m ON m.transaction_id = c.transaction_id AND m.rn = 1
