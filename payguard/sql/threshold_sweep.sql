-- Confusion counts and ratios of the stored model at thresholds 0.10-0.90.
WITH s AS (SELECT label, score FROM {{tree_scores}}),
th AS (SELECT round(0.10 + 0.05 * i, 2) AS threshold FROM range(17) r(i)),
c AS (SELECT threshold, count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE score >= threshold AND label = 0) AS fp,
        count(*) FILTER (WHERE NOT score >= threshold AND label = 1) AS fn,
        count(*) FILTER (WHERE NOT score >= threshold AND label = 0) AS tn
      FROM th, s GROUP BY 1),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT threshold, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
  CASE WHEN tp + fp + fn + tn > 0 THEN (tp + fp) / (tp + fp + fn + tn) ELSE 0 END AS block_rate
FROM r
