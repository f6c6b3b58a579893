-- 50-bin density histograms of amount per class, legitimate amounts capped at p99.
WITH f AS (SELECT l.label, a.amount_zar AS v FROM {{label_transactions}} l
           JOIN {{amount_time_features}} a USING (transaction_id)),
cap AS (SELECT quantile_cont(v, 0.99) AS c FROM f WHERE label = 0),
g AS (SELECT label, CASE WHEN label = 0 AND v > cap.c THEN cap.c ELSE v END AS v FROM f, cap),
r AS (SELECT label, min(v) AS mn, max(v) AS mx, count(*) AS n,
        CASE WHEN max(v) > min(v) THEN 50 ELSE 1 END AS nb FROM g GROUP BY 1),
w AS (SELECT *, CASE WHEN nb > 1 THEN (mx - mn) / 50 ELSE 1.0 END AS width FROM r),
b AS (SELECT w.*, i AS bin FROM w, range(50) t(i) WHERE i < nb),
c AS (SELECT g.label, CASE WHEN w.nb = 1 THEN 0 ELSE least(floor((g.v - w.mn) / w.width), 49) END AS bin,
             count(*) AS k FROM g JOIN w USING (label) GROUP BY 1, 2)
SELECT b.label, b.bin::INT AS bin, b.mn + b.bin * b.width AS lo,
       CASE WHEN b.bin = b.nb - 1 THEN b.mx ELSE b.mn + (b.bin + 1) * b.width END AS hi,
       coalesce(c.k, 0) AS "count", coalesce(c.k, 0) / (b.n * b.width) AS density
FROM b LEFT JOIN c ON c.label = b.label AND c.bin = b.bin
