-- Alert events of the log with their contract check.
WITH a AS (
  SELECT "partition", "offset", value->>'$.payload.alert_id' AS alert_id,
    value->>'$.payload.transaction_id' AS transaction_id,
    value->>'$.payload.account_id' AS account_id,
    TRY_CAST(value->>'$.payload.timestamp' AS TIMESTAMPTZ) AS "timestamp",
    value->>'$.payload.timestamp' AS ts_text,
    value->>'$.payload.severity' AS severity,
    value->>'$.payload.predicted_fraud_type' AS fraud_type,
    value->>'$.payload.sim_swap_score' AS s1, value->>'$.payload.gnn_score' AS s2,
    value->>'$.payload.ensemble_score' AS s3
  FROM topic_messages
  WHERE json_valid(value) AND value->>'$.event_type' = 'fraud.alert.created'
), r AS (
  SELECT *, TRY_CAST(s3 AS DOUBLE) AS ensemble_score, list_sort(list_filter([
    CASE WHEN (s1 IS NOT NULL AND coalesce(TRY_CAST(s1 AS DOUBLE) NOT BETWEEN 0 AND 1, true))
           OR (s2 IS NOT NULL AND coalesce(TRY_CAST(s2 AS DOUBLE) NOT BETWEEN 0 AND 1, true))
           OR (s3 IS NOT NULL AND coalesce(TRY_CAST(s3 AS DOUBLE) NOT BETWEEN 0 AND 1, true))
         THEN 'bad_score' END,
    CASE WHEN NOT coalesce(severity IN ('LOW','MEDIUM','HIGH','CRITICAL'), false) THEN 'bad_severity' END,
    CASE WHEN alert_id IS NULL OR transaction_id IS NULL OR account_id IS NULL OR ts_text IS NULL
         THEN 'missing_field' END], lambda x: x IS NOT NULL)) AS reasons
  FROM a
)
SELECT *, len(reasons) = 0 AS valid FROM r
