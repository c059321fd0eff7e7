-- Per column: unlabelled rows, non-null ones, and rows / values never seen in the labelled log.
WITH t AS (SELECT 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'province' AS "column", CAST(province AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'make' AS "column", CAST(make AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'model' AS "column", CAST(model AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM impressions_test),
l AS (SELECT DISTINCT * FROM (SELECT 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'province' AS "column", CAST(province AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'make' AS "column", CAST(make AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'model' AS "column", CAST(model AS VARCHAR) AS value FROM impressions UNION ALL SELECT 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM impressions) WHERE value IS NOT NULL),
j AS (SELECT t."column", t.value, l.value IS NOT NULL AS seen FROM t LEFT JOIN l ON t."column" = l."column" AND t.value = l.value)
SELECT "column", count(*) AS test_rows, count(value) AS test_non_null,
       sum(CASE WHEN value IS NOT NULL AND NOT seen THEN 1 ELSE 0 END) AS unseen_rows,
       count(DISTINCT CASE WHEN value IS NOT NULL AND NOT seen THEN value END) AS unseen_values
FROM j GROUP BY "column"
