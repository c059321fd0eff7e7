-- Mean over all runs of each run's mean test probability, for every unlabelled impression.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'test'),
run AS (SELECT run_id, instance_id, avg(prob) AS score FROM s GROUP BY ALL)
SELECT t.instance_id, avg(run.score) AS predicted_score, CAST(count(run.score) AS INTEGER) AS n_runs
FROM (SELECT instance_id, row_number() OVER () AS row FROM impressions_test) t LEFT JOIN run USING (instance_id)
GROUP BY t.instance_id, t.row
