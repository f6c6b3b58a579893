-- p50, p95, p99 of alert scores by interpolation inside histogram buckets.
WITH h AS (SELECT le, "count", total, coalesce(lag(le) OVER (ORDER BY le), 0) AS lower,
                  coalesce(lag("count") OVER (ORDER BY le), 0) AS below FROM {{metric_histograms}}),
q AS (SELECT unnest([0.5, 0.95, 0.99]) AS q),
f AS (SELECT q.q, arg_min(h, h.le) AS b FROM q, h WHERE h."count" >= q.q * h.total GROUP BY q.q)
SELECT q.q, CASE WHEN b.total = 0 THEN NULL WHEN b.le = 'inf'::DOUBLE THEN 1.0
  ELSE b.lower + (b.le - b.lower) * (q.q * b.total - b.below) / (b."count" - b.below) END AS value
FROM q LEFT JOIN f USING (q)
