-- Distinct values of every other column per advertiser, over both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
u AS (SELECT advert_id, 'instance_id' AS "column", CAST(instance_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'time' AS "column", CAST(time AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL UNION ALL SELECT advert_id, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM b WHERE advert_id IS NOT NULL)
SELECT advert_id, "column", count(DISTINCT value) AS n_distinct FROM u GROUP BY ALL
