-- Type, rows, fill and distinct counts of every column, each log profiled separately.
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT 'impressions' AS "table", c."column", t.type, count(*) AS rows, count(value) AS non_null,
       count(value) / count(*) AS fill_rate, count(DISTINCT value) AS n_distinct,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct_with_null
FROM (SELECT 'instance_id' AS "column", CAST(instance_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'click' AS "column", CAST(click AS VARCHAR) AS value FROM imp UNION ALL SELECT 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM imp UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM imp UNION ALL SELECT 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM imp UNION ALL SELECT 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM imp UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM imp UNION ALL SELECT 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM imp UNION ALL SELECT 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM imp UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM imp UNION ALL SELECT 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM imp UNION ALL SELECT 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM imp UNION ALL SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM imp UNION ALL SELECT 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM imp UNION ALL SELECT 'time' AS "column", CAST(time AS VARCHAR) AS value FROM imp UNION ALL SELECT 'province' AS "column", CAST(province AS VARCHAR) AS value FROM imp UNION ALL SELECT 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM imp UNION ALL SELECT 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM imp UNION ALL SELECT 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM imp UNION ALL SELECT 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM imp UNION ALL SELECT 'os' AS "column", CAST(os AS VARCHAR) AS value FROM imp UNION ALL SELECT 'make' AS "column", CAST(make AS VARCHAR) AS value FROM imp UNION ALL SELECT 'model' AS "column", CAST(model AS VARCHAR) AS value FROM imp) c JOIN (SELECT 'instance_id' AS "column", 'bigint' AS type UNION ALL SELECT 'click' AS "column", 'int' AS type UNION ALL SELECT 'adid' AS "column", 'bigint' AS type UNION ALL SELECT 'advert_id' AS "column", 'bigint' AS type UNION ALL SELECT 'orderid' AS "column", 'bigint' AS type UNION ALL SELECT 'advert_industry_inner' AS "column", 'string' AS type UNION ALL SELECT 'advert_name' AS "column", 'string' AS type UNION ALL SELECT 'campaign_id' AS "column", 'bigint' AS type UNION ALL SELECT 'creative_id' AS "column", 'bigint' AS type UNION ALL SELECT 'creative_type' AS "column", 'int' AS type UNION ALL SELECT 'creative_tp_dnf' AS "column", 'int' AS type UNION ALL SELECT 'creative_is_jump' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_download' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_js' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_voicead' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_width' AS "column", 'int' AS type UNION ALL SELECT 'creative_height' AS "column", 'int' AS type UNION ALL SELECT 'creative_has_deeplink' AS "column", 'boolean' AS type UNION ALL SELECT 'app_cate_id' AS "column", 'double' AS type UNION ALL SELECT 'f_channel' AS "column", 'string' AS type UNION ALL SELECT 'app_id' AS "column", 'double' AS type UNION ALL SELECT 'inner_slot_id' AS "column", 'string' AS type UNION ALL SELECT 'app_paid' AS "column", 'boolean' AS type UNION ALL SELECT 'user_tags' AS "column", 'string' AS type UNION ALL SELECT 'city' AS "column", 'string' AS type UNION ALL SELECT 'carrier' AS "column", 'int' AS type UNION ALL SELECT 'time' AS "column", 'bigint' AS type UNION ALL SELECT 'province' AS "column", 'string' AS type UNION ALL SELECT 'nnt' AS "column", 'int' AS type UNION ALL SELECT 'devtype' AS "column", 'int' AS type UNION ALL SELECT 'os_name' AS "column", 'string' AS type UNION ALL SELECT 'osv' AS "column", 'string' AS type UNION ALL SELECT 'os' AS "column", 'int' AS type UNION ALL SELECT 'make' AS "column", 'string' AS type UNION ALL SELECT 'model' AS "column", 'string' AS type) t ON c."column" = t."column" GROUP BY c."column", t.type
UNION ALL
SELECT 'impressions_test' AS "table", c."column", t.type, count(*) AS rows, count(value) AS non_null,
       count(value) / count(*) AS fill_rate, count(DISTINCT value) AS n_distinct,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct_with_null
FROM (SELECT 'instance_id' AS "column", CAST(instance_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'time' AS "column", CAST(time AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'province' AS "column", CAST(province AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'os' AS "column", CAST(os AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'make' AS "column", CAST(make AS VARCHAR) AS value FROM impressions_test UNION ALL SELECT 'model' AS "column", CAST(model AS VARCHAR) AS value FROM impressions_test) c JOIN (SELECT 'instance_id' AS "column", 'bigint' AS type UNION ALL SELECT 'adid' AS "column", 'bigint' AS type UNION ALL SELECT 'advert_id' AS "column", 'bigint' AS type UNION ALL SELECT 'orderid' AS "column", 'bigint' AS type UNION ALL SELECT 'advert_industry_inner' AS "column", 'string' AS type UNION ALL SELECT 'advert_name' AS "column", 'string' AS type UNION ALL SELECT 'campaign_id' AS "column", 'bigint' AS type UNION ALL SELECT 'creative_id' AS "column", 'bigint' AS type UNION ALL SELECT 'creative_type' AS "column", 'int' AS type UNION ALL SELECT 'creative_tp_dnf' AS "column", 'int' AS type UNION ALL SELECT 'creative_is_jump' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_download' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_js' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_is_voicead' AS "column", 'boolean' AS type UNION ALL SELECT 'creative_width' AS "column", 'int' AS type UNION ALL SELECT 'creative_height' AS "column", 'int' AS type UNION ALL SELECT 'creative_has_deeplink' AS "column", 'boolean' AS type UNION ALL SELECT 'app_cate_id' AS "column", 'double' AS type UNION ALL SELECT 'f_channel' AS "column", 'string' AS type UNION ALL SELECT 'app_id' AS "column", 'double' AS type UNION ALL SELECT 'inner_slot_id' AS "column", 'string' AS type UNION ALL SELECT 'app_paid' AS "column", 'boolean' AS type UNION ALL SELECT 'user_tags' AS "column", 'string' AS type UNION ALL SELECT 'city' AS "column", 'string' AS type UNION ALL SELECT 'carrier' AS "column", 'int' AS type UNION ALL SELECT 'time' AS "column", 'bigint' AS type UNION ALL SELECT 'province' AS "column", 'string' AS type UNION ALL SELECT 'nnt' AS "column", 'int' AS type UNION ALL SELECT 'devtype' AS "column", 'int' AS type UNION ALL SELECT 'os_name' AS "column", 'string' AS type UNION ALL SELECT 'osv' AS "column", 'string' AS type UNION ALL SELECT 'os' AS "column", 'int' AS type UNION ALL SELECT 'make' AS "column", 'string' AS type UNION ALL SELECT 'model' AS "column", 'string' AS type) t ON c."column" = t."column" GROUP BY c."column", t.type
