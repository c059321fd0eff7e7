-- Correlation of group size and group click rate per key.
WITH imp AS (SELECT DISTINCT * FROM impressions),
g AS (SELECT 'adid' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE adid IS NOT NULL GROUP BY adid UNION ALL SELECT 'advert_id' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE advert_id IS NOT NULL GROUP BY advert_id UNION ALL SELECT 'campaign_id' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE campaign_id IS NOT NULL GROUP BY campaign_id UNION ALL SELECT 'app_id' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE app_id IS NOT NULL GROUP BY app_id UNION ALL SELECT 'inner_slot_id' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE inner_slot_id IS NOT NULL GROUP BY inner_slot_id UNION ALL SELECT 'city' AS key_column, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr FROM imp WHERE city IS NOT NULL GROUP BY city)
SELECT key_column, count(*) AS groups,
       CASE WHEN count(*) < 2 OR stddev_pop(n) = 0 OR stddev_pop(ctr) = 0 THEN NULL ELSE corr(n, ctr) END AS r
FROM g GROUP BY key_column
