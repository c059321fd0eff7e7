-- Occurrences of labelled-log tags per impression of both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test), imp AS (SELECT DISTINCT * FROM impressions),
v AS (SELECT DISTINCT token FROM (SELECT unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp)),
t AS (SELECT instance_id, is_train, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM b)
SELECT instance_id, is_train, token, count(*) AS n FROM t WHERE token IN (SELECT token FROM v) GROUP BY ALL
