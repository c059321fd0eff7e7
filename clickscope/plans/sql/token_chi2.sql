-- Chi-square score of every labelled-log tag against the click label.
WITH imp AS (SELECT DISTINCT * FROM impressions),
p AS (SELECT avg(click) AS p1 FROM imp),
t AS (SELECT click, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp),
a AS (SELECT token, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS o1 FROM t GROUP BY token),
chi AS (SELECT token, n, o1, CASE WHEN p1 > 0 AND p1 < 1 THEN
          (o1 - n * p1) * (o1 - n * p1) / (n * p1) + ((n - o1) - n * (1 - p1)) * ((n - o1) - n * (1 - p1)) / (n * (1 - p1))
        END AS score FROM a, p)
SELECT token, n, o1, score FROM chi
