-- Alert contract check per alert message.
SELECT "partition", "offset", alert_id, valid, reasons FROM {{alert_checks}}
