-- Outage proximity features per payment.
WITH o AS (SELECT DISTINCT * FROM outages),
c AS (SELECT transaction_id, sender_province, "timestamp" AS t FROM {{clean_payments}}),
e AS (SELECT c.transaction_id, max(o.end_time) AS last_end FROM c JOIN o
      ON o.province_code = c.sender_province AND o.end_time <= c.t GROUP BY 1),
s AS (SELECT c.transaction_id, min(o.start_time) AS next_start FROM c JOIN o
      ON o.province_code = c.sender_province AND o.start_time > c.t GROUP BY 1),
f AS (
  SELECT a.transaction_id, a.active, coalesce(a.stage, 0)::INT AS stage,
    CASE WHEN (epoch_us(c.t) - epoch_us(e.last_end)) / 60000000.0 <= 120
         THEN (epoch_us(c.t) - epoch_us(e.last_end)) / 60000000.0 END AS minutes_since_end,
    (epoch_us(s.next_start) - epoch_us(c.t)) / 60000000.0 AS minutes_to_next
  FROM {{active_outage}} a JOIN c USING (transaction_id)
  LEFT JOIN e USING (transaction_id) LEFT JOIN s USING (transaction_id)
)
SELECT *, minutes_since_end IS NOT NULL AS ended_last_2h,
       coalesce(minutes_to_next <= 30, false) AS starts_next_30m FROM f
