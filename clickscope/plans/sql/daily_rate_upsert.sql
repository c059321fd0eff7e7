-- Rows, clicks and rate per key, value and period 27..34; unlabelled rows count as click -1.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test),
r AS (SELECT *, CAST(day(DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER)) AS INTEGER) AS d FROM b),
p AS (SELECT *, CASE WHEN d < 27 THEN d + 31 ELSE d END AS period, coalesce(click, -1) AS c FROM r),
u AS (SELECT 'advert_id' AS key_column, CAST(advert_id AS VARCHAR) AS value, period, c FROM p WHERE advert_id IS NOT NULL
  UNION ALL SELECT 'advert_industry_inner' AS key_column, advert_industry_inner AS value, period, c FROM p WHERE advert_industry_inner IS NOT NULL
  UNION ALL SELECT 'advert_name' AS key_column, advert_name AS value, period, c FROM p WHERE advert_name IS NOT NULL
  UNION ALL SELECT 'campaign_id' AS key_column, CAST(campaign_id AS VARCHAR) AS value, period, c FROM p WHERE campaign_id IS NOT NULL
  UNION ALL SELECT 'creative_height' AS key_column, CAST(creative_height AS VARCHAR) AS value, period, c FROM p WHERE creative_height IS NOT NULL
  UNION ALL SELECT 'creative_tp_dnf' AS key_column, CAST(creative_tp_dnf AS VARCHAR) AS value, period, c FROM p WHERE creative_tp_dnf IS NOT NULL
  UNION ALL SELECT 'creative_width' AS key_column, CAST(creative_width AS VARCHAR) AS value, period, c FROM p WHERE creative_width IS NOT NULL
  UNION ALL SELECT 'province' AS key_column, province AS value, period, c FROM p WHERE province IS NOT NULL
  UNION ALL SELECT 'app_id' AS key_column, CAST(app_id AS VARCHAR) AS value, period, c FROM p WHERE app_id IS NOT NULL),
vals AS (SELECT DISTINCT 'advert_id' AS key_column, CAST(advert_id AS VARCHAR) AS value FROM p WHERE advert_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'advert_industry_inner' AS key_column, advert_industry_inner AS value FROM p WHERE advert_industry_inner IS NOT NULL
  UNION ALL SELECT DISTINCT 'advert_name' AS key_column, advert_name AS value FROM p WHERE advert_name IS NOT NULL
  UNION ALL SELECT DISTINCT 'campaign_id' AS key_column, CAST(campaign_id AS VARCHAR) AS value FROM p WHERE campaign_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'creative_height' AS key_column, CAST(creative_height AS VARCHAR) AS value FROM p WHERE creative_height IS NOT NULL
  UNION ALL SELECT DISTINCT 'creative_tp_dnf' AS key_column, CAST(creative_tp_dnf AS VARCHAR) AS value FROM p WHERE creative_tp_dnf IS NOT NULL
  UNION ALL SELECT DISTINCT 'creative_width' AS key_column, CAST(creative_width AS VARCHAR) AS value FROM p WHERE creative_width IS NOT NULL
  UNION ALL SELECT DISTINCT 'province' AS key_column, province AS value FROM p WHERE province IS NOT NULL
  UNION ALL SELECT DISTINCT 'app_id' AS key_column, CAST(app_id AS VARCHAR) AS value FROM p WHERE app_id IS NOT NULL),
grid AS (SELECT key_column, value, CAST(range AS INTEGER) AS period FROM vals, range(27, 35)),
t AS (SELECT g.key_column, g.value, g.period, count(u.c) AS rows, coalesce(sum(u.c), 0) AS clicks
      FROM grid g LEFT JOIN u ON u.key_column = g.key_column AND u.value = g.value
        AND ((g.period = 27 AND u.period <= 27) OR (g.period > 27 AND u.period < g.period))
      GROUP BY ALL),
rt AS (SELECT key_column, value, period, rows, clicks,
              CASE WHEN rows > 0 THEN round_even(clicks / rows, 5) ELSE 0.0 END AS rate FROM t)
SELECT * FROM rt
