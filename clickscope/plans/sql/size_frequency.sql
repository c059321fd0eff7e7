-- Number of ads having each group size.
WITH imp AS (SELECT DISTINCT * FROM impressions),
sizes AS (SELECT adid, count(*) AS size FROM imp WHERE adid IS NOT NULL GROUP BY adid)
SELECT size, count(*) AS n_groups FROM sizes GROUP BY size
