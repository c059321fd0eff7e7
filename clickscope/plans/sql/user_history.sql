-- Earlier impressions, clicks and views of the same ad by the same user, over both logs.
WITH both_logs AS (
  SELECT DISTINCT instance_id, true AS is_train, click, adid, time, model, make, city, province, user_tags FROM impressions
  UNION ALL
  SELECT instance_id, false, NULL, adid, time, model, make, city, province, user_tags FROM impressions_test),
r AS (
  SELECT *, coalesce(model, '-1') || coalesce(make, '-1') || coalesce(city, '-1') || coalesce(province, '-1')
            || coalesce(user_tags, '-1') AS u
  FROM both_logs)
SELECT instance_id, is_train, count(*) OVER before AS prior_impressions,
       CAST(count(*) FILTER (click = 1) OVER before AS BIGINT) AS prior_clicks,
       count(*) OVER (PARTITION BY u, adid ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_same_ad,
       time - max(time) OVER before AS seconds_since_last
FROM r
WINDOW before AS (PARTITION BY u ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
