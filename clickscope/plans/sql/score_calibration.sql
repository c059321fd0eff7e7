-- Predicted against observed click rate per equal-count decile of each run's labelled validation scores.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'valid' AND prob IS NOT NULL),
l AS (SELECT DISTINCT instance_id, click FROM impressions),
j AS (SELECT s.run_id, s.fold, s.instance_id, s.prob, CAST(l.click AS DOUBLE) AS y
      FROM s JOIN l ON s.instance_id = l.instance_id),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prob, instance_id, fold) - 1 AS rk,
             count(*) OVER (PARTITION BY run_id) AS cnt FROM j)
SELECT run_id, CAST(floor(rk * 10 / cnt) AS INTEGER) AS bin, count(*) AS n, avg(prob) AS mean_prob,
       avg(y) AS click_share, min(prob) AS min_prob, max(prob) AS max_prob
FROM r GROUP BY ALL
