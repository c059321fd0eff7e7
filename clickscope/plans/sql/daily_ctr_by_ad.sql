-- Rows, clicks and click rate per ad and UTC+08:00 calendar day.
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT adid, DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER) AS day,
       count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM imp WHERE adid IS NOT NULL GROUP BY ALL
