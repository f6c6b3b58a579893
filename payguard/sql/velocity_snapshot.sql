-- Per sender, payments in trailing windows ending 2024-12-31T00:00Z.
SELECT sender_account_id,
  count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 5 MINUTE) AS count_5min,
  count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 1 HOUR) AS count_1hr,
  count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 24 HOUR) AS count_24hr,
  count(*) AS count_7day
FROM {{clean_payments}}
WHERE "timestamp" <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
  AND "timestamp" >= TIMESTAMPTZ '2024-12-31 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1
