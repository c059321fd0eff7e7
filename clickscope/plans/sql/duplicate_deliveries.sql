-- Ids delivered more than once, and whether all copies agree.
SELECT instance_id, count(*) AS copies,
       count(DISTINCT impressions) = 1 AS identical
FROM impressions GROUP BY instance_id HAVING count(*) > 1
