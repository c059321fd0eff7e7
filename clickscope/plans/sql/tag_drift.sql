-- Per log: rows with tags, rows with a tag unseen in the labelled log, known and unknown occurrences.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test), imp AS (SELECT DISTINCT * FROM impressions),
v AS (SELECT DISTINCT token FROM (SELECT unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp)),
t AS (SELECT instance_id, is_train, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM b),
r AS (SELECT instance_id, is_train,
             sum(CASE WHEN token IN (SELECT token FROM v) THEN 1 ELSE 0 END) AS known,
             sum(CASE WHEN token IN (SELECT token FROM v) THEN 0 ELSE 1 END) AS unknown
      FROM t GROUP BY ALL)
SELECT is_train, count(*) AS rows_with_tags, sum(CASE WHEN unknown > 0 THEN 1 ELSE 0 END) AS rows_with_unknown,
       sum(known) AS known_occurrences, sum(unknown) AS unknown_occurrences
FROM r GROUP BY is_train
