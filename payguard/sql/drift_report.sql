-- Drift level per feature and overall.
WITH p AS {{psi}},
l AS (SELECT feature, psi, CASE WHEN psi > 0.2 THEN 'drift' WHEN psi > 0.1 THEN 'warning' ELSE 'stable' END AS level FROM p)
SELECT * FROM l
UNION ALL
SELECT NULL, coalesce(max(psi), 0.0),
  CASE WHEN bool_or(level = 'drift') THEN 'drift' WHEN bool_or(level = 'warning') THEN 'warning' ELSE 'stable' END
FROM l
