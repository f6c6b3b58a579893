-- Rail and category indicators in the fixed model vocabulary.
SELECT transaction_id,
  coalesce(payment_rail = 'ATM', false)::INT AS payment_rail_ATM,
  coalesce(payment_rail = 'CARD_CNP', false)::INT AS payment_rail_CARD_CNP,
  coalesce(payment_rail = 'CARD_PRESENT', false)::INT AS payment_rail_CARD_PRESENT,
  coalesce(payment_rail = 'CASH_DEPOSIT', false)::INT AS payment_rail_CASH_DEPOSIT,
  coalesce(payment_rail = 'EFT', false)::INT AS payment_rail_EFT,
  coalesce(payment_rail = 'MOBILE_APP', false)::INT AS payment_rail_MOBILE_APP,
  coalesce(payment_rail = 'PAYSHAP', false)::INT AS payment_rail_PAYSHAP,
  coalesce(merchant_category = 'clothing', false)::INT AS merchant_category_clothing,
  coalesce(merchant_category = 'crypto_exchange', false)::INT AS merchant_category_crypto_exchange,
  coalesce(merchant_category = 'electronics', false)::INT AS merchant_category_electronics,
  coalesce(merchant_category = 'fuel', false)::INT AS merchant_category_fuel,
  coalesce(merchant_category = 'gambling', false)::INT AS merchant_category_gambling,
  coalesce(merchant_category = 'grocery', false)::INT AS merchant_category_grocery,
  coalesce(merchant_category = 'peer_transfer', false)::INT AS merchant_category_peer_transfer,
  coalesce(merchant_category = 'pharmacy', false)::INT AS merchant_category_pharmacy,
  coalesce(merchant_category = 'restaurant', false)::INT AS merchant_category_restaurant,
  coalesce(merchant_category = 'spaza_shop', false)::INT AS merchant_category_spaza_shop,
  coalesce(merchant_category = 'taxi', false)::INT AS merchant_category_taxi,
  coalesce(merchant_category = 'unknown', false)::INT AS merchant_category_unknown,
  coalesce(merchant_category = 'utilities', false)::INT AS merchant_category_utilities
FROM {{clean_payments}}
