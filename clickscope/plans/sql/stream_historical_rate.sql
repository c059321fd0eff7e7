-- Historical click rate per advertiser and period 27..34 from the labelled log.
WITH imp AS (SELECT DISTINCT * FROM impressions),
p AS (SELECT advert_id, click,
             CASE WHEN d < 27 THEN d + 31 ELSE d END AS period
      FROM (SELECT *, CAST(day(DATE '1970-01-01' + CAST(floor((time + 28800) / 86400) AS INTEGER)) AS INTEGER) AS d
            FROM imp) WHERE advert_id IS NOT NULL),
grid AS (SELECT DISTINCT advert_id, CAST(range AS INTEGER) AS period FROM p, range(27, 35)),
t AS (SELECT g.advert_id, g.period, count(p.click) AS rows, coalesce(sum(p.click), 0) AS clicks
      FROM grid g LEFT JOIN p ON p.advert_id = g.advert_id
        AND ((g.period = 27 AND p.period <= 27) OR (g.period > 27 AND p.period < g.period))
      GROUP BY ALL)
SELECT advert_id, period, rows, clicks, CASE WHEN rows > 0 THEN round_even(clicks / rows, 5) ELSE 0.0 END AS rate
FROM t
