-- ROC points of the stored model on labelled payments, with the exact area.
WITH s AS (SELECT label, score FROM {{tree_scores}}),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
d AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1),
c AS (SELECT threshold, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
             sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM d),
a AS (SELECT CASE WHEN max(t.P) > 0 AND max(t.N) > 0 THEN
        sum(d.neg * (2 * c.tp - d.pos)) / (2.0 * max(t.P) * max(t.N)) END AS auc
      FROM d JOIN c USING (threshold), t)
SELECT threshold, CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr, auc
FROM c, t, a
UNION ALL SELECT 'inf'::DOUBLE, 0.0, 0.0, auc FROM a
