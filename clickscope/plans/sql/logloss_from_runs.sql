-- Out-of-fold log loss per run and fold, and per run over all folds.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'valid'),
l AS (SELECT DISTINCT instance_id, click FROM impressions),
j AS (SELECT s.run_id, s.fold, CAST(l.click AS DOUBLE) AS y, s.prob,
             least(greatest(s.prob, 1e-15), 1 - 1e-15) AS pc
      FROM s JOIN l ON s.instance_id = l.instance_id WHERE s.prob IS NOT NULL)
SELECT run_id, fold, count(*) AS n, avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS logloss,
       avg(prob) AS mean_prob, avg(y) AS click_share
FROM j GROUP BY GROUPING SETS ((run_id, fold), (run_id))
