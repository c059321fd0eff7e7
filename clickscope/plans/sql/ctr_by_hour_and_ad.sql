-- Rows, clicks and click rate per ad and UTC+08:00 hour in the labelled log (repeats once).
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT adid, CAST(floor(((time + 28800) % 86400) / 3600) AS INTEGER) AS hour, count(*) AS n,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM imp WHERE adid IS NOT NULL GROUP BY ALL
