-- Mean non-null test probability per run and impression, with the folds counted.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'test')
SELECT run_id, instance_id, avg(prob) AS predicted_score, CAST(count(prob) AS INTEGER) AS n_folds
FROM s GROUP BY ALL
