-- Click rate per (app_id, adid) pair in the labelled log.
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT app_id, adid, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM imp WHERE app_id IS NOT NULL AND adid IS NOT NULL GROUP BY app_id, adid
