-- Decile bins and expected shares of amount, log amount and hour before 2024-12-17.
WITH c AS (SELECT amount_zar::DOUBLE AS amount_zar, ln(1 + amount_zar::DOUBLE) AS log_amount,
                  hour("timestamp")::DOUBLE AS hour_of_day
           FROM {{clean_payments}} WHERE "timestamp" < TIMESTAMPTZ '2024-12-17 00:00:00+00'),
l AS (SELECT 'amount_zar' AS feature, amount_zar AS v FROM c UNION ALL
      SELECT 'log_amount', log_amount FROM c UNION ALL SELECT 'hour_of_day', hour_of_day FROM c),
e AS (SELECT feature, list_sort(list_distinct(quantile_cont(v, [0,0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0]))) AS edges
      FROM l GROUP BY 1),
bins AS (SELECT feature, i - 1 AS bin, edges[i] AS lo, edges[i + 1] AS hi, len(edges) AS ne
         FROM e, range(1, 11) r(i) WHERE i < len(edges)),
n AS (SELECT feature, count(*) AS n FROM l GROUP BY 1),
cnt AS (SELECT b.feature, b.bin, count(l.v) AS k FROM bins b LEFT JOIN l ON l.feature = b.feature
        AND l.v >= b.lo AND (l.v < b.hi OR (b.bin = b.ne - 2 AND l.v <= b.hi)) GROUP BY 1, 2)
SELECT b.feature, b.bin::INT AS bin, b.lo, b.hi,
       CASE WHEN cnt.k = 0 THEN 1e-6 ELSE cnt.k / n.n END AS share
FROM bins b JOIN cnt USING (feature, bin) JOIN n USING (feature)
