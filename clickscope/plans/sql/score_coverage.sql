-- Per run: unlabelled ids, ids scored, ids scored by all five folds, missing and extra ids.
WITH s AS (SELECT DISTINCT * FROM score_runs WHERE split = 'test'),
t AS (SELECT DISTINCT instance_id FROM impressions_test),
per AS (SELECT run_id, instance_id,
               count(DISTINCT CASE WHEN prob IS NOT NULL AND fold BETWEEN 0 AND 4 THEN fold END) AS cf
        FROM s GROUP BY ALL),
f AS (SELECT per.*, per.instance_id IN (SELECT instance_id FROM t) AS in_test FROM per)
SELECT run_id, (SELECT count(*) FROM t) AS test_ids,
       sum(CASE WHEN in_test THEN 1 ELSE 0 END) AS scored_ids,
       sum(CASE WHEN in_test AND cf = 5 THEN 1 ELSE 0 END) AS complete_ids,
       (SELECT count(*) FROM t) - sum(CASE WHEN in_test THEN 1 ELSE 0 END) AS missing_ids,
       sum(CASE WHEN in_test THEN 0 ELSE 1 END) AS extra_ids
FROM f GROUP BY run_id
