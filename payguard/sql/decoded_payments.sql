-- Valid transaction events of the log as conformed payments, the earliest
-- message (partition, offset) per transaction id.
WITH m AS (
  SELECT "partition", "offset", value, json_valid(value) AS ok FROM topic_messages
), e AS (
  SELECT "partition", "offset",
    value->>'$.event_id' AS event_id, value->>'$.event_type' AS event_type,
    value->>'$.schema_version' AS schema_version,
    value->>'$.payload.transaction_id' AS transaction_id,
    TRY_CAST(value->>'$.payload.timestamp' AS TIMESTAMPTZ) AS "timestamp",
    value->>'$.payload.sender_account_id' AS sender_account_id,
    value->>'$.payload.receiver_account_id' AS receiver_account_id,
    TRY_CAST(value->>'$.payload.amount_zar' AS DECIMAL(38,10)) AS amount_zar,
    value->>'$.payload.payment_rail' AS payment_rail,
    value->>'$.payload.merchant_category' AS merchant_category,
    value->>'$.payload.merchant_id' AS merchant_id,
    value->>'$.payload.sender_device_id' AS sender_device_id,
    value->>'$.payload.sender_province' AS sender_province,
    value->>'$.payload.receiver_province' AS receiver_province,
    TRY_CAST(lower(value->>'$.payload.is_fraud') AS BOOLEAN) AS is_fraud,
    value->>'$.payload.fraud_type' AS fraud_type,
    TRY_CAST(lower(value->>'$.payload.sim_swap_detected') AS BOOLEAN) AS sim_swap_detected,
    TRY_CAST(lower(value->>'$.payload.loadshedding_active') AS BOOLEAN) AS loadshedding_active
  FROM m WHERE ok
), v AS (
  SELECT * FROM e WHERE event_type = 'transaction.created' AND schema_version = '1.0'
    AND transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND sender_account_id IS NOT NULL
    AND amount_zar IS NOT NULL AND amount_zar > 0
    AND coalesce(payment_rail IN ('PAYSHAP','EFT','CARD_CNP','CARD_PRESENT','ATM','MOBILE_APP','CASH_DEPOSIT'), false)
    AND (merchant_category IS NULL OR merchant_category IN ('spaza_shop','grocery','fuel','taxi',
         'restaurant','clothing','electronics','pharmacy','utilities','gambling','crypto_exchange',
         'peer_transfer','salary','unknown'))
    AND (sender_province IS NULL OR sender_province IN ('GP','WC','KZN','EC','LP','MP','NW','FS','NC'))
    AND (receiver_province IS NULL OR receiver_province IN ('GP','WC','KZN','EC','LP','MP','NW','FS','NC'))
    AND (fraud_type IS NULL OR (fraud_type IN ('SIM_SWAP','FRAUD_RING','ACCOUNT_TAKEOVER','APP_FRAUD',
         'CARD_NOT_PRESENT','IDENTITY_THEFT') AND is_fraud IS DISTINCT FROM false))
)
SELECT transaction_id, "timestamp", sender_account_id, receiver_account_id,
       round(amount_zar, 2)::DECIMAL(18,2) AS amount_zar, payment_rail,
       coalesce(merchant_category, 'unknown') AS merchant_category, merchant_id, sender_device_id,
       sender_province, is_fraud, coalesce(sim_swap_detected, false) AS sim_swap_detected,
       coalesce(loadshedding_active, false) AS loadshedding_active, event_id, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "partition", "offset") AS rn FROM v)
WHERE rn = 1
