-- Rows, clicks, non-clicks and click rate per ad in the labelled log (repeats once).
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT adid, count(*) AS n,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 0 THEN 1 ELSE 0 END) AS non_clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM imp WHERE adid IS NOT NULL GROUP BY adid
