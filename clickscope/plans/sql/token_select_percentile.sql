-- Keep the 95 % of tags with the highest rounded score; ties at the threshold by code point order.
WITH imp AS (SELECT DISTINCT * FROM impressions),
p AS (SELECT avg(click) AS p1 FROM imp),
t AS (SELECT click, unnest(regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}')) AS token FROM imp),
a AS (SELECT token, count(*) AS n, sum(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS o1 FROM t GROUP BY token),
chi AS (SELECT token, n, o1, CASE WHEN p1 > 0 AND p1 < 1 THEN
          (o1 - n * p1) * (o1 - n * p1) / (n * p1) + ((n - o1) - n * (1 - p1)) * ((n - o1) - n * (1 - p1)) / (n * (1 - p1))
        END AS score FROM a, p),
s AS (SELECT token, round_even(score, 9) AS score FROM chi),
r AS (SELECT token, score, row_number() OVER (ORDER BY score, token) - 1 AS rn FROM s WHERE score IS NOT NULL),
q AS (SELECT count(*) AS v, 0.05 * (count(*) - 1) AS pos FROM r),
e AS (SELECT q.v, q.pos,
             (SELECT score FROM r WHERE rn = floor(q.pos)) AS s_lo,
             (SELECT score FROM r WHERE rn = ceil(q.pos)) AS s_hi FROM q),
k AS (SELECT v, s_lo + (pos - floor(pos)) * (s_hi - s_lo) AS t FROM e),
th AS (SELECT k.v, k.t, (SELECT count(*) FROM r WHERE r.score > k.t) AS above FROM k),
tied AS (SELECT token, row_number() OVER (ORDER BY token) AS tr FROM r WHERE score = (SELECT t FROM th))
SELECT s.token, s.score,
       coalesce(s.score > th.t OR (s.score = th.t AND tied.tr <= floor(0.95 * th.v) - th.above), false) AS kept
FROM s CROSS JOIN th LEFT JOIN tied ON s.token = tied.token
