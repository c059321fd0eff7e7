-- Summary of rows per ad.
WITH imp AS (SELECT DISTINCT * FROM impressions),
sizes AS (SELECT adid, count(*) AS size FROM imp WHERE adid IS NOT NULL GROUP BY adid)
SELECT count(*) AS groups, avg(size) AS mean, stddev_samp(size) AS sd, min(size) AS min,
       quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
       quantile_cont(size, 0.75) AS q75, max(size) AS max
FROM sizes
