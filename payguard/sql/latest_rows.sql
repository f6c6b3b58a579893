-- The 1000 latest decoded payments.
SELECT transaction_id, "timestamp" FROM {{decoded_payments}}
ORDER BY "timestamp" DESC, transaction_id DESC LIMIT 1000
