-- Missing optional values replaced by the sentinel -1.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train, CAST(coalesce(click, -1) AS INTEGER) AS click, coalesce(make, '-1') AS make,
       coalesce(model, '-1') AS model, coalesce(osv, '-1') AS osv, coalesce(user_tags, '-1') AS user_tags,
       coalesce(f_channel, '-1') AS f_channel, coalesce(app_cate_id, -1.0) AS app_cate_id,
       coalesce(app_id, -1.0) AS app_id
FROM b
