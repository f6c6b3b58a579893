-- 1 when the sender's previous payment used another (or an unknown) device.
SELECT transaction_id,
       CASE WHEN rn > 1 AND sender_device_id IS NOT NULL AND prev IS NOT NULL
            AND sender_device_id = prev THEN 0 ELSE 1 END::INT AS device_changed
FROM (SELECT transaction_id, sender_device_id,
             lag(sender_device_id) OVER w AS prev, row_number() OVER w AS rn
      FROM {{clean_payments}}
      WINDOW w AS (PARTITION BY sender_account_id ORDER BY "timestamp", transaction_id))
