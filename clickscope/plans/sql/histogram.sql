-- 40 equal-width bins of rows per ad, all bins listed.
WITH imp AS (SELECT DISTINCT * FROM impressions),
sizes AS (SELECT adid, CAST(count(*) AS DOUBLE) AS size FROM imp WHERE adid IS NOT NULL GROUP BY adid),
r AS (SELECT min(size) AS lo, max(size) AS hi, (max(size) - min(size)) / 40 AS w FROM sizes),
b AS (SELECT CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((size - r.lo) * 40 / (r.hi - r.lo)) AS BIGINT) + 1, 40) END AS bin
      FROM sizes, r),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT bins.bin, r.lo + (bins.bin - 1) * r.w AS lo, r.lo + bins.bin * r.w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n
FROM bins, r
