-- The five dataset gates on the stored tables.
WITH p AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE coalesce(is_fraud, false)) AS fraud,
         min(amount_zar) AS mn FROM payments
), r AS (
  SELECT count(*) AS rep FROM (SELECT transaction_id FROM payments GROUP BY 1 HAVING count(*) > 1)
), a AS (SELECT count(*) AS n FROM accounts)
SELECT 'fraud_rate_in_range' AS "check", fraud / n AS value,
       coalesce(fraud / n BETWEEN 0.0001 AND 0.05, false) AS passed FROM p
UNION ALL SELECT 'payments_nonempty', n::DOUBLE, n > 0 FROM p
UNION ALL SELECT 'accounts_nonempty', n::DOUBLE, n > 0 FROM a
UNION ALL SELECT 'min_amount_positive', mn, coalesce(mn > 0, false) FROM p
UNION ALL SELECT 'unique_transaction_ids', rep::DOUBLE, rep = 0 FROM r
