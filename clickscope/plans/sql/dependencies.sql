-- For each id column and other column: the most distinct values in one group, and whether at most one.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
d AS (SELECT 'adid' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(adid AS VARCHAR) AS kv FROM b WHERE adid IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'advert_id' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(advert_id AS VARCHAR) AS kv FROM b WHERE advert_id IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'orderid' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(orderid AS VARCHAR) AS kv FROM b WHERE orderid IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'campaign_id' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(campaign_id AS VARCHAR) AS kv FROM b WHERE campaign_id IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'creative_id' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(creative_id AS VARCHAR) AS kv FROM b WHERE creative_id IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'app_id' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(app_id AS VARCHAR) AS kv FROM b WHERE app_id IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'inner_slot_id' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'city' AS "column", CAST(city AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(inner_slot_id AS VARCHAR) AS kv FROM b WHERE inner_slot_id IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column" UNION ALL SELECT 'city' AS key_column, "column", max(n) AS max_distinct FROM (
    SELECT kv, "column", count(DISTINCT value) AS n FROM (
      SELECT kv, 'adid' AS "column", CAST(adid AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'advert_industry_inner' AS "column", CAST(advert_industry_inner AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'advert_name' AS "column", CAST(advert_name AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_type' AS "column", CAST(creative_type AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_tp_dnf' AS "column", CAST(creative_tp_dnf AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_is_jump' AS "column", CAST(creative_is_jump AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_is_download' AS "column", CAST(creative_is_download AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_is_js' AS "column", CAST(creative_is_js AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_is_voicead' AS "column", CAST(creative_is_voicead AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_width' AS "column", CAST(creative_width AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_height' AS "column", CAST(creative_height AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'creative_has_deeplink' AS "column", CAST(creative_has_deeplink AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'f_channel' AS "column", CAST(f_channel AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'inner_slot_id' AS "column", CAST(inner_slot_id AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'app_paid' AS "column", CAST(app_paid AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'user_tags' AS "column", CAST(user_tags AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'carrier' AS "column", CAST(carrier AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'province' AS "column", CAST(province AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'nnt' AS "column", CAST(nnt AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'devtype' AS "column", CAST(devtype AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'os_name' AS "column", CAST(os_name AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'osv' AS "column", CAST(osv AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'os' AS "column", CAST(os AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'make' AS "column", CAST(make AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL) UNION ALL SELECT kv, 'model' AS "column", CAST(model AS VARCHAR) AS value FROM (SELECT *, CAST(city AS VARCHAR) AS kv FROM b WHERE city IS NOT NULL)
    ) GROUP BY ALL) GROUP BY "column")
SELECT key_column, "column", max_distinct, max_distinct <= 1 AS determined FROM d
