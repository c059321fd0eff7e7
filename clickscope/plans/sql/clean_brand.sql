-- Canonical brand from the raw make.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
h AS (SELECT instance_id, is_train, make, lower(CASE WHEN contains(coalesce(make, 'nan'), ',') THEN split_part(coalesce(make, 'nan'), ',', 1)
                 WHEN contains(coalesce(make, 'nan'), ' ') THEN split_part(coalesce(make, 'nan'), ' ', 1)
                 WHEN contains(coalesce(make, 'nan'), '-') THEN split_part(coalesce(make, 'nan'), '-', 1)
                 ELSE coalesce(make, 'nan') END) AS l FROM b)
SELECT instance_id, is_train, make, CASE WHEN contains(l, 'iphone') THEN 'apple' WHEN contains(l, 'redmi') THEN 'xiaomi'
            WHEN contains(l, 'vivo') THEN 'vivo' WHEN contains(l, 'oppo') THEN 'oppo'
            WHEN l = 'mi' THEN 'xiaomi' WHEN l = 'meitu' THEN 'meizu' WHEN l = 'nan' THEN NULL
            WHEN l = 'honor' THEN 'huawei' WHEN l IN ('le', 'letv', 'lemobile', 'lephone', 'blephone') THEN 'leshi'
            ELSE l END AS make_clean FROM h
