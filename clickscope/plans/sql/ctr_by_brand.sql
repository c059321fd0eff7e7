-- Rows, clicks and click rate per cleaned brand in the labelled log.
WITH imp AS (SELECT DISTINCT * FROM impressions),
h AS (SELECT click, lower(CASE WHEN contains(coalesce(make, 'nan'), ',') THEN split_part(coalesce(make, 'nan'), ',', 1)
                 WHEN contains(coalesce(make, 'nan'), ' ') THEN split_part(coalesce(make, 'nan'), ' ', 1)
                 WHEN contains(coalesce(make, 'nan'), '-') THEN split_part(coalesce(make, 'nan'), '-', 1)
                 ELSE coalesce(make, 'nan') END) AS l FROM imp)
SELECT CASE WHEN contains(l, 'iphone') THEN 'apple' WHEN contains(l, 'redmi') THEN 'xiaomi'
            WHEN contains(l, 'vivo') THEN 'vivo' WHEN contains(l, 'oppo') THEN 'oppo'
            WHEN l = 'mi' THEN 'xiaomi' WHEN l = 'meitu' THEN 'meizu' WHEN l = 'nan' THEN NULL
            WHEN l = 'honor' THEN 'huawei' WHEN l IN ('le', 'letv', 'lemobile', 'lephone', 'blephone') THEN 'leshi'
            ELSE l END AS brand, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM h GROUP BY ALL
