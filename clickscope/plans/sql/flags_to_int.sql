-- The six flags as 0/1 integers.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train, CAST(creative_is_jump AS INTEGER) AS creative_is_jump,
       CAST(creative_is_download AS INTEGER) AS creative_is_download, CAST(creative_is_js AS INTEGER) AS creative_is_js,
       CAST(creative_is_voicead AS INTEGER) AS creative_is_voicead,
       CAST(creative_has_deeplink AS INTEGER) AS creative_has_deeplink, CAST(app_paid AS INTEGER) AS app_paid
FROM b
