-- Payments with prior velocity, distinct devices and snapshot fields.
SELECT c.transaction_id, c.sender_account_id, c.receiver_account_id, c.amount_zar, c.payment_rail,
       c."timestamp", c.sender_device_id, c.is_fraud, v.tx_count_5min, v.tx_count_1hr,
       v.tx_count_24hr, v.tx_count_7day, v.amount_sum_1hr, v.amount_sum_24hr, d.unique_devices_24hr,
       coalesce(s.device_change_24h, false) AS device_change_24h,
       coalesce(s.new_device_first_tx, false) AS new_device_first_tx,
       coalesce(s.days_since_account_open, 0) AS days_since_account_open,
       coalesce(s.prior_fraud_alerts_30d, 0) AS prior_fraud_alerts_30d
FROM {{clean_payments}} c JOIN {{prior_velocity}} v USING (transaction_id)
JOIN {{distinct_devices}} d USING (transaction_id) JOIN {{lookup_account_snapshot}} s USING (transaction_id)
