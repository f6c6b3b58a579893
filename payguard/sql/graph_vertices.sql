-- Accounts with [ln(1 + income), ln(1 + age)] (null or negative as 0);
-- distinct devices and merchants of clean payments with [1.0].
SELECT 'account' AS type, account_id AS id,
       [ln(1 + greatest(coalesce(monthly_income_zar, 0), 0)),
        ln(1 + greatest(coalesce(account_age_days, 0), 0))]::DOUBLE[] AS features
FROM accounts
UNION ALL
SELECT DISTINCT 'device', sender_device_id, [1.0]::DOUBLE[] FROM {{clean_payments}} WHERE sender_device_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'merchant', merchant_id, [1.0]::DOUBLE[] FROM {{clean_payments}} WHERE merchant_id IS NOT NULL
