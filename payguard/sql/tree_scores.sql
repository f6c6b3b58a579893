-- Margin and score of every training row under the stored tree model,
-- found by walking each tree from its root (x <= threshold goes left).
WITH RECURSIVE f AS {{training_features}},
long AS (UNPIVOT (SELECT * EXCLUDE (sender_account_id, "timestamp", label) FROM f)
         ON COLUMNS(* EXCLUDE (transaction_id)) INTO NAME feature VALUE v),
n AS (SELECT DISTINCT * FROM tree_nodes),
walk(transaction_id, tree, node) AS (
  SELECT f.transaction_id, t.tree, 0 FROM f, (SELECT DISTINCT tree FROM n) t
  UNION ALL
  SELECT w.transaction_id, w.tree,
         CASE WHEN coalesce(l.v, 0) <= nd.threshold THEN nd."left" ELSE nd."right" END
  FROM walk w JOIN n nd ON nd.tree = w.tree AND nd.node = w.node AND nd."left" IS NOT NULL
  LEFT JOIN long l ON l.transaction_id = w.transaction_id AND l.feature = nd.feature
)
SELECT f.transaction_id, f.sender_account_id, f.label, s.margin, 1 / (1 + exp(-s.margin)) AS score
FROM f JOIN (SELECT w.transaction_id, sum(coalesce(nd.value, 0) ORDER BY w.tree) AS margin FROM walk w
             JOIN n nd ON nd.tree = w.tree AND nd.node = w.node AND nd."left" IS NULL
             GROUP BY 1) s USING (transaction_id)
