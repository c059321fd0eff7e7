-- Rows of both logs sharing each impression's pair of values.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train,
       CASE WHEN adid IS NOT NULL AND app_id IS NOT NULL THEN count(*) OVER (PARTITION BY adid, app_id) END AS count_adid_app_id, CASE WHEN adid IS NOT NULL AND inner_slot_id IS NOT NULL THEN count(*) OVER (PARTITION BY adid, inner_slot_id) END AS count_adid_inner_slot_id, CASE WHEN adid IS NOT NULL AND city IS NOT NULL THEN count(*) OVER (PARTITION BY adid, city) END AS count_adid_city, CASE WHEN advert_id IS NOT NULL AND model IS NOT NULL THEN count(*) OVER (PARTITION BY advert_id, model) END AS count_advert_id_model
FROM b
