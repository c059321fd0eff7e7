-- Rows of both logs sharing each impression's value, null for a missing value.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train,
       CASE WHEN adid IS NOT NULL THEN count(*) OVER (PARTITION BY adid) END AS count_adid, CASE WHEN app_id IS NOT NULL THEN count(*) OVER (PARTITION BY app_id) END AS count_app_id, CASE WHEN inner_slot_id IS NOT NULL THEN count(*) OVER (PARTITION BY inner_slot_id) END AS count_inner_slot_id, CASE WHEN model IS NOT NULL THEN count(*) OVER (PARTITION BY model) END AS count_model, CASE WHEN user_tags IS NOT NULL THEN count(*) OVER (PARTITION BY user_tags) END AS count_user_tags, CASE WHEN city IS NOT NULL THEN count(*) OVER (PARTITION BY city) END AS count_city
FROM b
