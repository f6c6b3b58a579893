-- Province mismatch with the sender's account and amount relative to balance.
SELECT c.transaction_id,
       (coalesce(c.sender_province, '') <> coalesce(a.province, ''))::INT AS province_mismatch,
       CASE WHEN coalesce(a.balance_zar, 10000.0) + 1 = 0 THEN NULL
            ELSE c.amount_zar::DOUBLE / (coalesce(a.balance_zar, 10000.0) + 1) END AS amount_to_balance_ratio
FROM {{clean_payments}} c LEFT JOIN accounts a ON a.account_id = c.sender_account_id
