-- Model with the first separator kind present turned to blanks.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train, model, CASE WHEN contains(coalesce(model, 'nan'), ',') THEN replace(coalesce(model, 'nan'), ',', ' ')
            WHEN contains(coalesce(model, 'nan'), '+') THEN replace(coalesce(model, 'nan'), '+', ' ')
            WHEN contains(coalesce(model, 'nan'), '-') THEN replace(coalesce(model, 'nan'), '-', ' ')
            WHEN coalesce(model, 'nan') = 'nan' THEN NULL ELSE coalesce(model, 'nan') END AS model_clean FROM b
