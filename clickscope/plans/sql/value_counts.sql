-- Frequency and click rate of every value of the main text columns over both logs.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
u AS (UNPIVOT (SELECT is_train, click, advert_industry_inner, advert_name, inner_slot_id, f_channel,
                      city, province, os_name, osv, make, model FROM b)
      ON advert_industry_inner, advert_name, inner_slot_id, f_channel, city, province, os_name, osv, make, model
      INTO NAME "column" VALUE value)
SELECT "column", value, count(*) AS n, sum(CASE WHEN is_train THEN 1 ELSE 0 END) AS n_labelled,
       sum(CASE WHEN is_train THEN click ELSE 0 END) AS clicks,
       CASE WHEN sum(CASE WHEN is_train THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_train THEN click ELSE 0 END) / sum(CASE WHEN is_train THEN 1 ELSE 0 END) END AS ctr
FROM u WHERE value IS NOT NULL GROUP BY ALL
