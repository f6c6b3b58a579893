-- Expanding-window folds over payment months; the last month is the holdout.
WITH m AS (SELECT date_trunc('month', "timestamp" AT TIME ZONE 'UTC')::DATE AS month, count(*) AS payments
           FROM {{clean_payments}} GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY month) AS i, count(*) OVER () AS total FROM m),
k AS (SELECT unnest(range(greatest(2, (SELECT max(total) - 1 FROM o) - 2), (SELECT max(total) - 1 FROM o))) AS fold)
SELECT k.fold::INT AS fold, o.month, CASE WHEN o.i <= k.fold THEN 'train' ELSE 'validation' END AS role, o.payments
FROM k JOIN o ON o.i <= k.fold + 1
UNION ALL
SELECT NULL, month, 'holdout', payments FROM o WHERE i = total
