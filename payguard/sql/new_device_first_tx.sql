-- 1 on the first payment of each (sender, device) pair.
SELECT transaction_id,
       CASE WHEN sender_device_id IS NOT NULL AND row_number() OVER (
         PARTITION BY sender_account_id, sender_device_id ORDER BY "timestamp", transaction_id) = 1
       THEN 1 ELSE 0 END::INT AS new_device_first_tx
FROM {{clean_payments}}
