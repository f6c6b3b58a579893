-- Precision-recall points of the stored model and average precision.
WITH s AS (SELECT label, score FROM {{tree_scores}}),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P FROM s),
d AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1),
c AS (SELECT threshold, pos, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
             sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM d),
p AS (SELECT threshold, pos, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall, P FROM c, t)
SELECT threshold, precision, recall,
       (SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * precision) END FROM p) AS ap FROM p
