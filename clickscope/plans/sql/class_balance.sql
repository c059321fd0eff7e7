-- Clicks, non-clicks, share and ratio in the labelled log.
WITH imp AS (SELECT DISTINCT * FROM impressions),
c AS (SELECT count(*) AS rows, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
             sum(CASE WHEN click = 0 THEN 1 ELSE 0 END) AS non_clicks FROM imp)
SELECT rows, clicks, non_clicks, clicks / rows AS click_share,
       CASE WHEN non_clicks > 0 THEN clicks / non_clicks END AS ratio FROM c
