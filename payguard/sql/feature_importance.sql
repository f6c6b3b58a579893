-- Split count per feature of the stored model, ranked.
SELECT feature, splits, (rank() OVER (ORDER BY splits DESC))::INT AS rank FROM (
  SELECT feature, count(*) AS splits FROM (SELECT DISTINCT * FROM tree_nodes)
  WHERE feature IS NOT NULL GROUP BY 1)
