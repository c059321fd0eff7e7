-- Ids present in both logs with their labelled row counts.
SELECT instance_id, count(*) AS labelled_rows FROM impressions
WHERE instance_id IN (SELECT instance_id FROM impressions_test) GROUP BY instance_id
