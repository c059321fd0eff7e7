-- Advertiser names mapping to two or more advertiser ids, with rows per pair.
WITH both_logs AS (
  SELECT advert_name, advert_id FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL SELECT advert_name, advert_id FROM impressions_test),
p AS (SELECT advert_name, advert_id, count(*) AS n FROM both_logs
      WHERE advert_name IS NOT NULL AND advert_id IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE advert_name IN (SELECT advert_name FROM p GROUP BY advert_name HAVING count(*) >= 2)
