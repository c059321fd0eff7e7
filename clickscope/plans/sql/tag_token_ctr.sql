-- Rows, clicks and click rate of labelled impressions carrying each tag.
WITH imp AS (SELECT DISTINCT * FROM impressions),
t AS (SELECT DISTINCT instance_id, click, token FROM (SELECT instance_id, click, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp))
SELECT token, count(*) AS rows, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
       sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) / count(*) AS ctr
FROM t GROUP BY token
