-- Hour, day of month and part of day in UTC+08:00 for every impression of both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
t AS (SELECT instance_id, is_train, CAST(floor(((time + 28800) % 86400) / 3600) AS INTEGER) AS hour,
             CAST(day(DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER)) AS INTEGER) AS day
      FROM b)
SELECT instance_id, is_train, hour, day,
       CASE WHEN hour <= 6 THEN 1 WHEN hour <= 12 THEN 2 WHEN hour <= 18 THEN 3 ELSE 4 END AS hour_seg
FROM t
