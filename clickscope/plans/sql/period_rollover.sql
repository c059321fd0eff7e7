-- Day of month and the period continued over the month end.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
t AS (SELECT instance_id, is_train,
             CAST(day(DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER)) AS INTEGER) AS day
      FROM b)
SELECT instance_id, is_train, day, CASE WHEN day < 27 THEN day + 31 ELSE day END AS period FROM t
