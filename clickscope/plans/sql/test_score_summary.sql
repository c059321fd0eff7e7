-- Test probability figures per run and fold, and per run over all folds.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'test')
SELECT run_id, fold, count(*) AS n, sum(CASE WHEN prob IS NULL THEN 1 ELSE 0 END) AS n_null,
       avg(prob) AS mean_prob, min(prob) AS min_prob, max(prob) AS max_prob,
       count(DISTINCT instance_id) AS n_ids
FROM s GROUP BY GROUPING SETS ((run_id, fold), (run_id))
