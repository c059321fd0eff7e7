-- Value-to-code mapping of the label encoding.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
f AS (SELECT instance_id, is_train, coalesce(city, '-1') AS city, coalesce(province, '-1') AS province, coalesce(make, '-1') AS make, coalesce(model, '-1') AS model, coalesce(osv, '-1') AS osv, coalesce(os, -1) AS os, coalesce(adid, -1) AS adid, coalesce(advert_id, -1) AS advert_id, coalesce(orderid, -1) AS orderid, coalesce(advert_industry_inner, '-1') AS advert_industry_inner, coalesce(campaign_id, -1) AS campaign_id, coalesce(creative_id, -1) AS creative_id, coalesce(app_cate_id, -1.0) AS app_cate_id, coalesce(app_id, -1.0) AS app_id, coalesce(inner_slot_id, '-1') AS inner_slot_id, coalesce(advert_name, '-1') AS advert_name FROM b)
SELECT 'city' AS "column", city AS value, CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT city FROM f)
UNION ALL SELECT 'province' AS "column", province AS value, CAST(dense_rank() OVER (ORDER BY province) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT province FROM f)
UNION ALL SELECT 'make' AS "column", make AS value, CAST(dense_rank() OVER (ORDER BY make) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT make FROM f)
UNION ALL SELECT 'model' AS "column", model AS value, CAST(dense_rank() OVER (ORDER BY model) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT model FROM f)
UNION ALL SELECT 'osv' AS "column", osv AS value, CAST(dense_rank() OVER (ORDER BY osv) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT osv FROM f)
UNION ALL SELECT 'os' AS "column", CAST(os AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY os) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT os FROM f)
UNION ALL SELECT 'adid' AS "column", CAST(adid AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY adid) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT adid FROM f)
UNION ALL SELECT 'advert_id' AS "column", CAST(advert_id AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY advert_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT advert_id FROM f)
UNION ALL SELECT 'orderid' AS "column", CAST(orderid AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY orderid) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT orderid FROM f)
UNION ALL SELECT 'advert_industry_inner' AS "column", advert_industry_inner AS value, CAST(dense_rank() OVER (ORDER BY advert_industry_inner) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT advert_industry_inner FROM f)
UNION ALL SELECT 'campaign_id' AS "column", CAST(campaign_id AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY campaign_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT campaign_id FROM f)
UNION ALL SELECT 'creative_id' AS "column", CAST(creative_id AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY creative_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT creative_id FROM f)
UNION ALL SELECT 'app_cate_id' AS "column", CAST(app_cate_id AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY app_cate_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT app_cate_id FROM f)
UNION ALL SELECT 'app_id' AS "column", CAST(app_id AS VARCHAR) AS value, CAST(dense_rank() OVER (ORDER BY app_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT app_id FROM f)
UNION ALL SELECT 'inner_slot_id' AS "column", inner_slot_id AS value, CAST(dense_rank() OVER (ORDER BY inner_slot_id) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT inner_slot_id FROM f)
UNION ALL SELECT 'advert_name' AS "column", advert_name AS value, CAST(dense_rank() OVER (ORDER BY advert_name) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT advert_name FROM f)
