-- Rows and distinct ids per log and UTC+08:00 day, with the expected-span flag.
WITH d AS (
  SELECT 'impressions' AS "table", DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER) AS day,
         instance_id FROM impressions
  UNION ALL
  SELECT 'impressions_test', DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER), instance_id
  FROM impressions_test)
SELECT "table", day, count(*) AS rows, count(DISTINCT instance_id) AS distinct_ids,
       CASE WHEN "table" = 'impressions' THEN day BETWEEN DATE '2026-07-27' AND DATE '2026-08-02'
            ELSE day = DATE '2026-08-03' END AS in_span
FROM d GROUP BY ALL
