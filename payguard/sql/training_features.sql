-- The training table: id, sender, time, label and the 34 model inputs.
SELECT c.transaction_id, c.sender_account_id, c."timestamp", l.label,
  time_since_sim_swap_minutes::DOUBLE AS time_since_sim_swap_minutes,
  is_loadshedding_coincident::DOUBLE AS is_loadshedding_coincident,
  device_changed::DOUBLE AS device_changed,
  new_device_first_tx::DOUBLE AS new_device_first_tx,
  velocity_1h::DOUBLE AS velocity_1h,
  velocity_spike_ratio::DOUBLE AS velocity_spike_ratio,
  province_mismatch::DOUBLE AS province_mismatch,
  c.amount_zar::DOUBLE AS amount_zar,
  amount_to_balance_ratio::DOUBLE AS amount_to_balance_ratio,
  log_amount::DOUBLE AS log_amount,
  a.loadshedding_active::DOUBLE AS loadshedding_active,
  a.loadshedding_stage::DOUBLE AS loadshedding_stage,
  hour_of_day::DOUBLE AS hour_of_day,
  is_weekend::DOUBLE AS is_weekend,
  payment_rail_ATM::DOUBLE AS payment_rail_ATM,
  payment_rail_CARD_CNP::DOUBLE AS payment_rail_CARD_CNP,
  payment_rail_CARD_PRESENT::DOUBLE AS payment_rail_CARD_PRESENT,
  payment_rail_CASH_DEPOSIT::DOUBLE AS payment_rail_CASH_DEPOSIT,
  payment_rail_EFT::DOUBLE AS payment_rail_EFT,
  payment_rail_MOBILE_APP::DOUBLE AS payment_rail_MOBILE_APP,
  payment_rail_PAYSHAP::DOUBLE AS payment_rail_PAYSHAP,
  merchant_category_clothing::DOUBLE AS merchant_category_clothing,
  merchant_category_crypto_exchange::DOUBLE AS merchant_category_crypto_exchange,
  merchant_category_electronics::DOUBLE AS merchant_category_electronics,
  merchant_category_fuel::DOUBLE AS merchant_category_fuel,
  merchant_category_gambling::DOUBLE AS merchant_category_gambling,
  merchant_category_grocery::DOUBLE AS merchant_category_grocery,
  merchant_category_peer_transfer::DOUBLE AS merchant_category_peer_transfer,
  merchant_category_pharmacy::DOUBLE AS merchant_category_pharmacy,
  merchant_category_restaurant::DOUBLE AS merchant_category_restaurant,
  merchant_category_spaza_shop::DOUBLE AS merchant_category_spaza_shop,
  merchant_category_taxi::DOUBLE AS merchant_category_taxi,
  merchant_category_unknown::DOUBLE AS merchant_category_unknown,
  merchant_category_utilities::DOUBLE AS merchant_category_utilities
FROM {{clean_payments}} c
JOIN {{label_transactions}} l USING (transaction_id)
JOIN {{device_changed}} USING (transaction_id)
JOIN {{new_device_first_tx}} USING (transaction_id)
JOIN {{rolling_velocity}} USING (transaction_id)
JOIN {{velocity_spike_ratio}} USING (transaction_id)
JOIN {{sim_swap_proximity}} USING (transaction_id)
JOIN {{account_features}} USING (transaction_id)
JOIN (SELECT transaction_id, log_amount, hour_of_day, is_weekend, loadshedding_active,
             loadshedding_stage FROM {{amount_time_features}}) a USING (transaction_id)
JOIN {{one_hot_categories}} USING (transaction_id)
