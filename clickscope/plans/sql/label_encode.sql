-- Every categorical value as its 0-based rank among the sorted distinct values of both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
f AS (SELECT instance_id, is_train, coalesce(city, '-1') AS city, coalesce(province, '-1') AS province, coalesce(make, '-1') AS make, coalesce(model, '-1') AS model, coalesce(osv, '-1') AS osv, coalesce(os, -1) AS os, coalesce(adid, -1) AS adid, coalesce(advert_id, -1) AS advert_id, coalesce(orderid, -1) AS orderid, coalesce(advert_industry_inner, '-1') AS advert_industry_inner, coalesce(campaign_id, -1) AS campaign_id, coalesce(creative_id, -1) AS creative_id, coalesce(app_cate_id, -1.0) AS app_cate_id, coalesce(app_id, -1.0) AS app_id, coalesce(inner_slot_id, '-1') AS inner_slot_id, coalesce(advert_name, '-1') AS advert_name FROM b)
SELECT instance_id, is_train,
       CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code, CAST(dense_rank() OVER (ORDER BY province) - 1 AS INTEGER) AS province_code, CAST(dense_rank() OVER (ORDER BY make) - 1 AS INTEGER) AS make_code, CAST(dense_rank() OVER (ORDER BY model) - 1 AS INTEGER) AS model_code, CAST(dense_rank() OVER (ORDER BY osv) - 1 AS INTEGER) AS osv_code, CAST(dense_rank() OVER (ORDER BY os) - 1 AS INTEGER) AS os_code, CAST(dense_rank() OVER (ORDER BY adid) - 1 AS INTEGER) AS adid_code, CAST(dense_rank() OVER (ORDER BY advert_id) - 1 AS INTEGER) AS advert_id_code, CAST(dense_rank() OVER (ORDER BY orderid) - 1 AS INTEGER) AS orderid_code, CAST(dense_rank() OVER (ORDER BY advert_industry_inner) - 1 AS INTEGER) AS advert_industry_inner_code, CAST(dense_rank() OVER (ORDER BY campaign_id) - 1 AS INTEGER) AS campaign_id_code, CAST(dense_rank() OVER (ORDER BY creative_id) - 1 AS INTEGER) AS creative_id_code, CAST(dense_rank() OVER (ORDER BY app_cate_id) - 1 AS INTEGER) AS app_cate_id_code, CAST(dense_rank() OVER (ORDER BY app_id) - 1 AS INTEGER) AS app_id_code, CAST(dense_rank() OVER (ORDER BY inner_slot_id) - 1 AS INTEGER) AS inner_slot_id_code, CAST(dense_rank() OVER (ORDER BY advert_name) - 1 AS INTEGER) AS advert_name_code
FROM f
