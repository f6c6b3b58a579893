-- Class-weighted log loss of the stored model's margin per rail and overall.
WITH s AS (SELECT c.payment_rail AS "group", t.label, t.margin AS z FROM {{tree_scores}} t
           JOIN {{clean_payments}} c USING (transaction_id)),
g AS (SELECT "group", count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
        sum(CASE WHEN label = 1 THEN ln(1 + exp(-z)) END) AS lp,
        sum(CASE WHEN label = 0 THEN ln(1 + exp(z)) END) AS ln_ FROM s GROUP BY GROUPING SETS (("group"), ()))
SELECT "group", (n / greatest(p, 1) * coalesce(lp, 0) + coalesce(ln_, 0)) / (p + n) AS loss,
       n / greatest(p, 1) AS pos_weight, p + n AS "rows" FROM g
