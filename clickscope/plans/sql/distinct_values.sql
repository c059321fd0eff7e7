-- Distinct city values over both logs, null kept.
SELECT DISTINCT city AS value FROM (SELECT city FROM impressions UNION ALL SELECT city FROM impressions_test)
