-- Non-clicks and clicks per UTC+08:00 hour in the labelled log.
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT CAST(floor(((time + 28800) % 86400) / 3600) AS INTEGER) AS hour,
       sum(CASE WHEN click = 0 THEN 1 ELSE 0 END) AS n_click_0,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS n_click_1
FROM imp GROUP BY ALL
