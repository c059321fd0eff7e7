-- Per ad: rows, distinct user_tags and the most common user_tags value's rows.
WITH imp AS (SELECT DISTINCT * FROM impressions),
p AS (SELECT adid, user_tags, count(*) AS cnt FROM imp WHERE adid IS NOT NULL GROUP BY adid, user_tags)
SELECT adid, sum(cnt) AS rows, count(user_tags) AS n_distinct,
       coalesce(max(CASE WHEN user_tags IS NOT NULL THEN cnt END), 0) AS mode_n
FROM p GROUP BY adid
