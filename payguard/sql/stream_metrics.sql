-- Distinct alerts per tumbling 1- and 5-minute window of the payload time
-- (UTC) and severity, over alert events with valid JSON and a parsable time.
WITH a AS (
  SELECT json_extract_string(value, '$.payload.alert_id') AS alert_id,
         json_extract_string(value, '$.payload.severity') AS severity,
         TRY_CAST(json_extract_string(value, '$.payload.timestamp') AS TIMESTAMPTZ) AS ts
  FROM topic_messages
  WHERE json_valid(value) AND json_extract_string(value, '$.event_type') = 'fraud.alert.created'
),
d AS (SELECT DISTINCT alert_id, severity, ts FROM a WHERE ts IS NOT NULL AND alert_id IS NOT NULL),
w(m) AS (VALUES (1), (5))
SELECT m AS window_minutes, to_timestamp(floor(epoch(ts) / (m * 60)) * m * 60) AS window_start, severity,
       count(DISTINCT alert_id) AS alerts
FROM d, w GROUP BY ALL
