-- Every distinct raw osv, make and model with its cleaned form and rows.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
pre AS (
  SELECT instance_id, is_train, osv,
         replace(replace(replace(replace(replace(replace(coalesce(osv, 'nan'), 'iOS', ''), 'android', ''),
                 ' ', ''), 'iPhoneOS', ''), '_', '.'), 'Android5.1', '.') AS v
  FROM b),
p2 AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+')
                        OR v IN ('nan', 'unknown', '11.39999961853027', '10.30000019073486', '11.30000019073486')
                      THEN NULL WHEN v = '3.0.4-RS-20160720.1914' THEN '3.0.4' ELSE v END AS pv FROM pre),
cnt AS (SELECT pv, count(*) AS c FROM p2 WHERE pv IS NOT NULL GROUP BY pv),
p3 AS (SELECT p2.*, CASE WHEN cnt.c > 2 THEN p2.pv END AS kept FROM p2 LEFT JOIN cnt ON p2.pv = cnt.pv),
ver AS (SELECT *, array_to_string((CASE WHEN len(string_split(coalesce(kept, 'nan'), '.')) < 3
                     THEN list_concat(string_split(coalesce(kept, 'nan'), '.'), ['0', '0', '0'])
                     ELSE string_split(coalesce(kept, 'nan'), '.') END)[1:3], '.') AS osv_clean FROM p3),
vo AS (SELECT 'osv' AS "column", osv AS raw, any_value(osv_clean) AS cleaned, count(*) AS rows FROM ver GROUP BY osv),
mk AS (SELECT 'make' AS "column", make AS raw, count(*) AS rows, lower(CASE WHEN contains(coalesce(make, 'nan'), ',') THEN split_part(coalesce(make, 'nan'), ',', 1)
                 WHEN contains(coalesce(make, 'nan'), ' ') THEN split_part(coalesce(make, 'nan'), ' ', 1)
                 WHEN contains(coalesce(make, 'nan'), '-') THEN split_part(coalesce(make, 'nan'), '-', 1)
                 ELSE coalesce(make, 'nan') END) AS l FROM b GROUP BY make),
md AS (SELECT 'model' AS "column", model AS raw, CASE WHEN contains(coalesce(model, 'nan'), ',') THEN replace(coalesce(model, 'nan'), ',', ' ')
            WHEN contains(coalesce(model, 'nan'), '+') THEN replace(coalesce(model, 'nan'), '+', ' ')
            WHEN contains(coalesce(model, 'nan'), '-') THEN replace(coalesce(model, 'nan'), '-', ' ')
            WHEN coalesce(model, 'nan') = 'nan' THEN NULL ELSE coalesce(model, 'nan') END AS cleaned, count(*) AS rows FROM b GROUP BY model)
SELECT * FROM vo
UNION ALL SELECT "column", raw, CASE WHEN contains(l, 'iphone') THEN 'apple' WHEN contains(l, 'redmi') THEN 'xiaomi'
            WHEN contains(l, 'vivo') THEN 'vivo' WHEN contains(l, 'oppo') THEN 'oppo'
            WHEN l = 'mi' THEN 'xiaomi' WHEN l = 'meitu' THEN 'meizu' WHEN l = 'nan' THEN NULL
            WHEN l = 'honor' THEN 'huawei' WHEN l IN ('le', 'letv', 'lemobile', 'lephone', 'blephone') THEN 'leshi'
            ELSE l END AS cleaned, rows FROM mk
UNION ALL SELECT * FROM md
