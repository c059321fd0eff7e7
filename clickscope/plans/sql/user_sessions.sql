-- Visits of each user over both logs, ended by more than 1,800 seconds without an impression.
WITH both_logs AS (
  SELECT DISTINCT instance_id, 1 AS labelled, click, adid, time, model, make, city, province, user_tags FROM impressions
  UNION ALL
  SELECT instance_id, 0, NULL, adid, time, model, make, city, province, user_tags FROM impressions_test),
r AS (
  SELECT *, coalesce(model, '-1') || coalesce(make, '-1') || coalesce(city, '-1') || coalesce(province, '-1')
            || coalesce(user_tags, '-1') AS user_key
  FROM both_logs),
gaps AS (SELECT *, time - lag(time) OVER (PARTITION BY user_key ORDER BY time) AS waited FROM r),
numbered AS (
  SELECT *, count(*) FILTER (waited IS NULL OR waited > 1800) OVER (
    PARTITION BY user_key ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit
  FROM gaps)
SELECT user_key, min(time) AS session_start, max(time) AS session_end, count(*) AS impressions, CAST(sum(labelled) AS BIGINT) AS labelled,
       count(*) FILTER (click = 1) AS clicks, count(DISTINCT adid) AS ads
FROM numbered
GROUP BY user_key, visit
