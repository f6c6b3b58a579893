-- Clean payments: distinct rows that break no contract rule, one per
-- transaction id (the earliest timestamp; ids tied on it are dropped).
WITH d AS (
  SELECT DISTINCT transaction_id, "timestamp", sender_account_id, receiver_account_id,
         amount_zar, payment_rail, merchant_category, merchant_id, sender_device_id,
         sender_province, receiver_province, is_fraud, fraud_type, sim_swap_detected,
         sim_swap_timestamp, loadshedding_active, loadshedding_stage
  FROM payments
), v AS (
  SELECT *,
    transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND sender_account_id IS NOT NULL
    AND amount_zar IS NOT NULL AND amount_zar > 0
    AND coalesce(payment_rail IN ('PAYSHAP','EFT','CARD_CNP','CARD_PRESENT','ATM','MOBILE_APP','CASH_DEPOSIT'), false)
    AND (merchant_category IS NULL OR merchant_category IN ('spaza_shop','grocery','fuel','taxi',
         'restaurant','clothing','electronics','pharmacy','utilities','gambling','crypto_exchange',
         'peer_transfer','salary','unknown'))
    AND (sender_province IS NULL OR sender_province IN ('GP','WC','KZN','EC','LP','MP','NW','FS','NC'))
    AND (receiver_province IS NULL OR receiver_province IN ('GP','WC','KZN','EC','LP','MP','NW','FS','NC'))
    AND (fraud_type IS NULL OR (fraud_type IN ('SIM_SWAP','FRAUD_RING','ACCOUNT_TAKEOVER','APP_FRAUD',
         'CARD_NOT_PRESENT','IDENTITY_THEFT') AND is_fraud IS DISTINCT FROM false)) AS ok
  FROM d
), w AS (
  SELECT *, min("timestamp") OVER (PARTITION BY transaction_id) AS first_ts FROM v WHERE ok
), r AS (
  SELECT *, count(*) OVER (PARTITION BY transaction_id, "timestamp") AS tied
  FROM w WHERE "timestamp" = first_ts
)
SELECT transaction_id, "timestamp", sender_account_id, receiver_account_id,
       round(amount_zar, 2)::DECIMAL(18,2) AS amount_zar, payment_rail,
       coalesce(merchant_category, 'unknown') AS merchant_category, merchant_id,
       sender_device_id, sender_province, receiver_province, is_fraud, fraud_type,
       coalesce(sim_swap_detected, false) AS sim_swap_detected, sim_swap_timestamp,
       coalesce(loadshedding_active, false) AS loadshedding_active, loadshedding_stage,
       ("timestamp" AT TIME ZONE 'UTC')::DATE AS "date"
FROM r WHERE tied = 1
