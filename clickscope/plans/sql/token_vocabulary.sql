-- Tags of the labelled log: code-point index, rows containing it, occurrences.
WITH imp AS (SELECT DISTINCT * FROM impressions),
t AS (SELECT instance_id, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp),
v AS (SELECT token, count(DISTINCT instance_id) AS doc_freq, count(*) AS total FROM t GROUP BY token)
SELECT token, CAST(row_number() OVER (ORDER BY token) - 1 AS INTEGER) AS index, doc_freq, total FROM v
