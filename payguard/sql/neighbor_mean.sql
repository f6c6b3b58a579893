-- Weight-counted mean of source feature vectors per (relation, destination).
WITH v AS {{graph_vertices}},
e AS {{graph_edges}},
r(relation, st, dt, dim) AS (VALUES ('transacts_with', 'account', 'merchant', 2),
  ('uses_device', 'account', 'device', 2), ('shared_by', 'device', 'account', 1),
  ('payshap_transfer', 'account', 'account', 2), ('eft_transfer', 'account', 'account', 2)),
x AS (SELECT e.relation, e.dst, e.weight, s.features FROM e JOIN r USING (relation)
      JOIN v s ON s.type = r.st AND s.id = e.src),
agg AS (SELECT relation, dst, sum(weight) AS w FROM x GROUP BY ALL),
comp AS (SELECT relation, dst, i, sum(weight * features[i]) / sum(weight) AS m
         FROM x, range(1, 3) t(i) WHERE i <= len(features) GROUP BY ALL),
means AS (SELECT relation, dst, list(m ORDER BY i) AS mean FROM comp GROUP BY ALL)
SELECT r.relation, t.id AS dst,
       coalesce(means.mean, list_transform(range(r.dim), lambda i: 0.0::DOUBLE)) AS mean,
       coalesce(agg.w, 0) AS in_weight
FROM r JOIN v t ON t.type = r.dt
LEFT JOIN means ON means.relation = r.relation AND means.dst = t.id
LEFT JOIN agg ON agg.relation = r.relation AND agg.dst = t.id
