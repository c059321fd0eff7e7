WITH logs AS (
    SELECT DISTINCT instance_id, campaign_id, time, model, make, city, province, user_tags FROM impressions
    UNION ALL
    SELECT instance_id, campaign_id, time, model, make, city, province, user_tags FROM impressions_test
), days AS (
    SELECT campaign_id, DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER) AS day,
           concat(coalesce(model, '-1'), coalesce(make, '-1'), coalesce(city, '-1'), coalesce(province, '-1'), coalesce(user_tags, '-1')) AS user_key
    FROM logs
), dates AS (SELECT DISTINCT day FROM days),
spans AS (SELECT a.day AS first_day, b.day AS last_day FROM dates a JOIN dates b ON a.day <= b.day)
SELECT campaign_id, first_day, last_day, count(*) AS impressions, count(DISTINCT user_key) AS users
FROM days JOIN spans ON day BETWEEN first_day AND last_day
GROUP BY campaign_id, first_day, last_day
