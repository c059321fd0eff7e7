-- model, or null when its exact value is held by at most two rows of both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
c AS (SELECT model, count(*) AS n FROM b WHERE model IS NOT NULL GROUP BY model)
SELECT b.instance_id, b.is_train, CASE WHEN c.n > 2 THEN b.model END AS value
FROM b LEFT JOIN c ON b.model = c.model
