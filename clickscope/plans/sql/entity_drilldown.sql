-- Profile of every column within the rows of the smallest ad of the labelled log.
WITH e AS (SELECT DISTINCT * FROM impressions WHERE adid = (SELECT min(adid) FROM impressions)),
u AS (SELECT 'instance_id' AS "column", CAST(instance_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'click' AS "column", CAST(click AS VARCHAR) AS value FROM e UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM e UNION ALL SELECT 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM e UNION ALL SELECT 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM e UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM e UNION ALL SELECT 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM e UNION ALL SELECT 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM e UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM e UNION ALL SELECT 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM e UNION ALL SELECT 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM e UNION ALL SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM e UNION ALL SELECT 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM e UNION ALL SELECT 'time' AS "column", CAST(time AS VARCHAR) AS value FROM e UNION ALL SELECT 'province' AS "column", CAST(province AS VARCHAR) AS value FROM e UNION ALL SELECT 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM e UNION ALL SELECT 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM e UNION ALL SELECT 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM e UNION ALL SELECT 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM e UNION ALL SELECT 'os' AS "column", CAST(os AS VARCHAR) AS value FROM e UNION ALL SELECT 'make' AS "column", CAST(make AS VARCHAR) AS value FROM e UNION ALL SELECT 'model' AS "column", CAST(model AS VARCHAR) AS value FROM e),
c AS (SELECT "column", value, count(*) AS cnt FROM u GROUP BY ALL)
SELECT "column", sum(cnt) AS rows, sum(CASE WHEN value IS NOT NULL THEN cnt ELSE 0 END) AS non_null,
       count(value) AS n_distinct, coalesce(max(CASE WHEN value IS NOT NULL THEN cnt END), 0) AS mode_n
FROM c GROUP BY "column"
