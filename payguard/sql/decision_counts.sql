-- Alerts per severity and predicted fraud type.
SELECT severity, coalesce(fraud_type, 'unknown') AS fraud_type, count(*) AS alerts
FROM {{valid_alerts}} GROUP BY 1, 2
