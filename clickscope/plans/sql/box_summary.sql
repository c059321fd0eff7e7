-- Box-plot figures of rows per ad.
WITH imp AS (SELECT DISTINCT * FROM impressions),
sizes AS (SELECT adid, count(*) AS size FROM imp WHERE adid IS NOT NULL GROUP BY adid),
q AS (SELECT quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
             quantile_cont(size, 0.75) AS q75 FROM sizes),
f AS (SELECT q25, q50, q75, q75 - q25 AS iqr, q25 - 1.5 * (q75 - q25) AS low,
             q75 + 1.5 * (q75 - q25) AS high FROM q)
SELECT q25, q50, q75, iqr,
       (SELECT min(size) FROM sizes WHERE size >= low AND size <= high) AS whisker_lo,
       (SELECT max(size) FROM sizes WHERE size >= low AND size <= high) AS whisker_hi,
       (SELECT count(*) FROM sizes WHERE size < low OR size > high) AS n_outliers
FROM f
