-- Integer columns wrapped into 16 bits.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT instance_id, is_train, CAST(((CAST(adid AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS adid, CAST(((CAST(advert_id AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS advert_id, CAST(((CAST(orderid AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS orderid, CAST(((CAST(campaign_id AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS campaign_id,
       CAST(((CAST(creative_id AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS creative_id, CAST(((CAST(creative_tp_dnf AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS creative_tp_dnf, CAST(((CAST(creative_width AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS creative_width, CAST(((CAST(creative_height AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS creative_height,
       CAST(((CAST(carrier AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS carrier, CAST(((CAST(nnt AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS nnt, CAST(((CAST(devtype AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS devtype, CAST(((CAST(os AS BIGINT) + 32768) % 65536 + 65536) % 65536 - 32768 AS SMALLINT) AS os
FROM b
