-- Mean, median, min, max per feature and class.
WITH f AS (SELECT l.label, a.amount_zar, a.log_amount, a.hour_of_day::DOUBLE AS hour_of_day,
                  v.velocity_1h::DOUBLE AS velocity_1h
           FROM {{label_transactions}} l JOIN {{amount_time_features}} a USING (transaction_id)
           JOIN {{rolling_velocity}} v USING (transaction_id)),
x AS (UNPIVOT f ON amount_zar, log_amount, hour_of_day, velocity_1h INTO NAME feature VALUE value)
SELECT feature, label, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       min(value) AS min, max(value) AS max, count(*) AS "rows" FROM x GROUP BY 1, 2
