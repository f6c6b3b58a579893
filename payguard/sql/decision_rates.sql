-- Alerts per second in 5-minute windows sliding by 1 minute.
WITH a AS (SELECT "timestamp" AS t, severity FROM {{valid_alerts}} WHERE "timestamp" IS NOT NULL),
w AS (SELECT a.*, time_bucket(INTERVAL 1 MINUTE, t) - INTERVAL (k) MINUTE AS window_start
      FROM a, range(5) r(k))
SELECT window_start, severity, count(*) / 300.0 AS rate FROM w GROUP BY 1, 2
UNION ALL
SELECT window_start, NULL, count(*) / 300.0 FROM w GROUP BY 1
