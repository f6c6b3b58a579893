-- Every distinct rejected payment row with the sorted names of broken rules.
WITH d AS (
  SELECT transaction_id, "timestamp", sender_account_id, receiver_account_id,
         amount_zar, payment_rail, merchant_category, merchant_id, sender_device_id,
         sender_province, receiver_province, is_fraud, fraud_type, sim_swap_detected,
         sim_swap_timestamp, loadshedding_active, loadshedding_stage, count(*) AS "count"
  FROM payments GROUP BY ALL
), v AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN transaction_id IS NULL THEN 'missing_id' END,
    CASE WHEN "timestamp" IS NULL THEN 'missing_timestamp' END,
    CASE WHEN sender_account_id IS NULL THEN 'missing_sender' END,
    CASE WHEN amount_zar IS NULL OR amount_zar <= 0 THEN 'bad_amount' END,
    CASE WHEN NOT coalesce(payment_rail IN ('PAYSHAP','EFT','CARD_CNP','CARD_PRESENT','ATM',
         'MOBILE_APP','CASH_DEPOSIT'), false) THEN 'bad_rail' END,
    CASE WHEN merchant_category IS NOT NULL AND merchant_category NOT IN ('spaza_shop','grocery',
         'fuel','taxi','restaurant','clothing','electronics','pharmacy','utilities','gambling',
         'crypto_exchange','peer_transfer','salary','unknown') THEN 'bad_category' END,
    CASE WHEN (sender_province IS NOT NULL AND sender_province NOT IN ('GP','WC','KZN','EC','LP',
         'MP','NW','FS','NC')) OR (receiver_province IS NOT NULL AND receiver_province NOT IN
         ('GP','WC','KZN','EC','LP','MP','NW','FS','NC')) THEN 'bad_province' END,
    CASE WHEN fraud_type IS NOT NULL AND (fraud_type NOT IN ('SIM_SWAP','FRAUD_RING',
         'ACCOUNT_TAKEOVER','APP_FRAUD','CARD_NOT_PRESENT','IDENTITY_THEFT') OR is_fraud = false)
         THEN 'bad_fraud_type' END], lambda x: x IS NOT NULL)) AS reasons
  FROM d
), firsts AS (
  SELECT transaction_id, min("timestamp") AS first_ts FROM v WHERE len(reasons) = 0 GROUP BY 1
), ties AS (
  SELECT v.transaction_id FROM v JOIN firsts f ON v.transaction_id = f.transaction_id
  AND v."timestamp" = f.first_ts WHERE len(v.reasons) = 0 GROUP BY 1 HAVING count(*) > 1
)
SELECT transaction_id, "timestamp", sender_account_id, amount_zar, reasons, "count" FROM v
WHERE len(reasons) > 0
UNION ALL
SELECT v.transaction_id, v."timestamp", v.sender_account_id, v.amount_zar, ['ambiguous_id'], v."count"
FROM v JOIN firsts f ON v.transaction_id = f.transaction_id AND v."timestamp" = f.first_ts
WHERE len(v.reasons) = 0 AND v.transaction_id IN (SELECT transaction_id FROM ties)
