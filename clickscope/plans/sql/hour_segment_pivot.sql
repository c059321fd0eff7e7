-- Non-clicks and clicks per part of the day.
WITH imp AS (SELECT DISTINCT * FROM impressions),
h AS (SELECT CAST(floor(((time + 28800) % 86400) / 3600) AS INTEGER) AS hour, click FROM imp)
SELECT CASE WHEN hour <= 6 THEN 1 WHEN hour <= 12 THEN 2 WHEN hour <= 18 THEN 3 ELSE 4 END AS hour_seg,
       sum(CASE WHEN click = 0 THEN 1 ELSE 0 END) AS n_click_0,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS n_click_1
FROM h GROUP BY ALL
