-- Cumulative histogram of alert ensemble scores.
WITH s AS (SELECT ensemble_score AS x FROM {{valid_alerts}} WHERE ensemble_score IS NOT NULL),
b AS (SELECT unnest([0.1,0.2,0.3,0.4,0.5,0.6,0.7,0.8,0.9,1.0,'inf'::DOUBLE]) AS le)
SELECT b.le, (SELECT count(*) FROM s WHERE x <= b.le) AS "count",
       (SELECT count(*) FROM s) AS total, coalesce((SELECT sum(x) FROM s), 0) AS "sum"
FROM b
