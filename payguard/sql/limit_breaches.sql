-- Per sender and UTC day, the limit rules that fire.
WITH g AS (
  SELECT sender_account_id, "date",
    coalesce(bool_or(payment_rail IN ('CASH_DEPOSIT','ATM') AND amount_zar > 24999), false) AS cash_over_limit,
    count(*) FILTER (WHERE payment_rail IN ('CASH_DEPOSIT','ATM') AND amount_zar <= 24999) >= 2
      AND coalesce(sum(amount_zar) FILTER (WHERE payment_rail IN ('CASH_DEPOSIT','ATM') AND amount_zar <= 24999) >= 20000, false) AS structuring,
    coalesce(bool_or(payment_rail = 'PAYSHAP' AND amount_zar > 3000), false) AS payshap_single,
    coalesce(sum(amount_zar) FILTER (WHERE payment_rail = 'PAYSHAP') > 5000, false) AS payshap_daily,
    coalesce(sum(amount_zar) FILTER (WHERE payment_rail = 'EFT') > 25000, false) AS eft_daily,
    coalesce(sum(amount_zar) FILTER (WHERE payment_rail IN ('CASH_DEPOSIT','ATM')), 0)::DECIMAL(18,2) AS cash_total
  FROM {{clean_payments}} GROUP BY 1, 2
)
SELECT * FROM g WHERE cash_over_limit OR structuring OR payshap_single OR payshap_daily OR eft_daily
