-- Long-form counts of every crossed feature with more than five distinct values.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
c AS (SELECT instance_id, is_train, coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(make, '-1') AS cross_app_cate_id_and_make,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(model, '-1') AS cross_app_cate_id_and_model,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(osv, '-1') AS cross_app_cate_id_and_osv,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(adid AS VARCHAR), '-1') AS cross_app_cate_id_and_adid,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(advert_name, '-1') AS cross_app_cate_id_and_advert_name,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(campaign_id AS VARCHAR), '-1') AS cross_app_cate_id_and_campaign_id,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(creative_id AS VARCHAR), '-1') AS cross_app_cate_id_and_creative_id,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(advert_industry_inner, '-1') AS cross_app_cate_id_and_advert_industry_inner,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(carrier AS VARCHAR), '-1') AS cross_app_cate_id_and_carrier,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(nnt AS VARCHAR), '-1') AS cross_app_cate_id_and_nnt,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(devtype AS VARCHAR), '-1') AS cross_app_cate_id_and_devtype,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(os AS VARCHAR), '-1') AS cross_app_cate_id_and_os,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(city, '-1') AS cross_app_cate_id_and_city,
       coalesce(CAST(app_cate_id AS VARCHAR), '-1.0') || '_' || coalesce(province, '-1') AS cross_app_cate_id_and_province,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(make, '-1') AS cross_app_id_and_make,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(model, '-1') AS cross_app_id_and_model,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(osv, '-1') AS cross_app_id_and_osv,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(adid AS VARCHAR), '-1') AS cross_app_id_and_adid,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(advert_name, '-1') AS cross_app_id_and_advert_name,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(campaign_id AS VARCHAR), '-1') AS cross_app_id_and_campaign_id,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(creative_id AS VARCHAR), '-1') AS cross_app_id_and_creative_id,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(advert_industry_inner, '-1') AS cross_app_id_and_advert_industry_inner,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(carrier AS VARCHAR), '-1') AS cross_app_id_and_carrier,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(nnt AS VARCHAR), '-1') AS cross_app_id_and_nnt,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(devtype AS VARCHAR), '-1') AS cross_app_id_and_devtype,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(CAST(os AS VARCHAR), '-1') AS cross_app_id_and_os,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(city, '-1') AS cross_app_id_and_city,
       coalesce(CAST(app_id AS VARCHAR), '-1.0') || '_' || coalesce(province, '-1') AS cross_app_id_and_province,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(make, '-1') AS cross_inner_slot_id_and_make,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(model, '-1') AS cross_inner_slot_id_and_model,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(osv, '-1') AS cross_inner_slot_id_and_osv,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(adid AS VARCHAR), '-1') AS cross_inner_slot_id_and_adid,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(advert_name, '-1') AS cross_inner_slot_id_and_advert_name,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(campaign_id AS VARCHAR), '-1') AS cross_inner_slot_id_and_campaign_id,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(creative_id AS VARCHAR), '-1') AS cross_inner_slot_id_and_creative_id,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(advert_industry_inner, '-1') AS cross_inner_slot_id_and_advert_industry_inner,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(carrier AS VARCHAR), '-1') AS cross_inner_slot_id_and_carrier,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(nnt AS VARCHAR), '-1') AS cross_inner_slot_id_and_nnt,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(devtype AS VARCHAR), '-1') AS cross_inner_slot_id_and_devtype,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(CAST(os AS VARCHAR), '-1') AS cross_inner_slot_id_and_os,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(city, '-1') AS cross_inner_slot_id_and_city,
       coalesce(inner_slot_id, '-1') || '_' || coalesce(province, '-1') AS cross_inner_slot_id_and_province FROM b),
u AS (UNPIVOT c ON cross_app_cate_id_and_make, cross_app_cate_id_and_model, cross_app_cate_id_and_osv, cross_app_cate_id_and_adid, cross_app_cate_id_and_advert_name, cross_app_cate_id_and_campaign_id, cross_app_cate_id_and_creative_id, cross_app_cate_id_and_advert_industry_inner, cross_app_cate_id_and_carrier, cross_app_cate_id_and_nnt, cross_app_cate_id_and_devtype, cross_app_cate_id_and_os, cross_app_cate_id_and_city, cross_app_cate_id_and_province, cross_app_id_and_make, cross_app_id_and_model, cross_app_id_and_osv, cross_app_id_and_adid, cross_app_id_and_advert_name, cross_app_id_and_campaign_id, cross_app_id_and_creative_id, cross_app_id_and_advert_industry_inner, cross_app_id_and_carrier, cross_app_id_and_nnt, cross_app_id_and_devtype, cross_app_id_and_os, cross_app_id_and_city, cross_app_id_and_province, cross_inner_slot_id_and_make, cross_inner_slot_id_and_model, cross_inner_slot_id_and_osv, cross_inner_slot_id_and_adid, cross_inner_slot_id_and_advert_name, cross_inner_slot_id_and_campaign_id, cross_inner_slot_id_and_creative_id, cross_inner_slot_id_and_advert_industry_inner, cross_inner_slot_id_and_carrier, cross_inner_slot_id_and_nnt, cross_inner_slot_id_and_devtype, cross_inner_slot_id_and_os, cross_inner_slot_id_and_city, cross_inner_slot_id_and_province INTO NAME name VALUE value),
n AS (SELECT name, value, count(*) AS cnt FROM u GROUP BY ALL),
g AS (SELECT name FROM n GROUP BY name HAVING count(*) > 5)
SELECT u.instance_id, u.is_train, 'count_' || u.name AS feature, n.cnt AS count
FROM u JOIN n ON u.name = n.name AND u.value = n.value WHERE u.name IN (SELECT name FROM g)
