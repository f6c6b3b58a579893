-- Valid alerts, one per alert id.
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY "partition", "offset") AS rn
               FROM {{alert_checks}} WHERE valid) WHERE rn = 1
