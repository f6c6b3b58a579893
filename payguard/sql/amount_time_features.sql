-- Amount, log amount, UTC hour, weekend flag and the reported outage.
SELECT transaction_id, amount_zar::DOUBLE AS amount_zar, ln(1 + amount_zar::DOUBLE) AS log_amount,
       hour("timestamp")::INT AS hour_of_day,
       (dayofweek("timestamp") IN (0, 6))::INT AS is_weekend,
       coalesce(loadshedding_active, false)::INT AS loadshedding_active,
       coalesce(loadshedding_stage, 0)::INT AS loadshedding_stage
FROM {{clean_payments}}
