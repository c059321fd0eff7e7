-- Daily impressions, clicks and rounded click rate per ad, repeats once.
WITH imp AS (SELECT DISTINCT * FROM impressions)
SELECT adid, DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER) AS day,
       count(*) AS impressions, sum(click) AS clicks, round_even(sum(click) / count(*), 5) AS ctr
FROM imp GROUP BY ALL
