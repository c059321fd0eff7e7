-- Distinct user keys per ad and distinct ads per user key.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
u AS (SELECT instance_id, is_train, adid,
             coalesce(model, '-1') || coalesce(make, '-1') || coalesce(city, '-1') || coalesce(province, '-1')
             || coalesce(user_tags, '-1') AS user_id FROM b),
a AS (SELECT adid, count(DISTINCT user_id) AS n FROM u GROUP BY adid),
k AS (SELECT user_id, count(DISTINCT adid) AS n FROM u GROUP BY user_id)
SELECT u.instance_id, u.is_train, a.n AS adid_user_id_nuq_num, k.n AS user_id_adid_nuq_num
FROM u LEFT JOIN a ON u.adid = a.adid LEFT JOIN k ON u.user_id = k.user_id
