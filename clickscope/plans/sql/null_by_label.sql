-- Rows per optional column, missing or present, and click value.
WITH imp AS (SELECT DISTINCT * FROM impressions),
u AS (
  SELECT 'user_tags' AS "column", user_tags IS NULL AS is_null, click FROM imp UNION ALL
  SELECT 'make', make IS NULL, click FROM imp UNION ALL
  SELECT 'model', model IS NULL, click FROM imp UNION ALL
  SELECT 'osv', osv IS NULL, click FROM imp UNION ALL
  SELECT 'app_cate_id', app_cate_id IS NULL, click FROM imp UNION ALL
  SELECT 'f_channel', f_channel IS NULL, click FROM imp UNION ALL
  SELECT 'app_id', app_id IS NULL, click FROM imp)
SELECT "column", is_null, click, count(*) AS n FROM u GROUP BY ALL
