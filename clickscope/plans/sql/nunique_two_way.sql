-- Distinct partners in both directions for 35 key/feature pairs, long form.
WITH b AS (
  SELECT *, true AS is_train FROM (SELECT DISTINCT * FROM impressions)
  UNION ALL BY NAME SELECT *, NULL::INTEGER AS click, false AS is_train FROM impressions_test)
SELECT b.instance_id, b.is_train, 'adid_model_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT model) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'model_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT model AS k, count(DISTINCT adid) AS v FROM b WHERE model IS NOT NULL GROUP BY model) g ON b.model = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_make_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT make) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'make_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT make AS k, count(DISTINCT adid) AS v FROM b WHERE make IS NOT NULL GROUP BY make) g ON b.make = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_os_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT os) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'os_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT os AS k, count(DISTINCT adid) AS v FROM b WHERE os IS NOT NULL GROUP BY os) g ON b.os = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_city_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT city) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'city_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT city AS k, count(DISTINCT adid) AS v FROM b WHERE city IS NOT NULL GROUP BY city) g ON b.city = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_province_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT province) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'province_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT province AS k, count(DISTINCT adid) AS v FROM b WHERE province IS NOT NULL GROUP BY province) g ON b.province = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_user_tags_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT user_tags) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'user_tags_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT user_tags AS k, count(DISTINCT adid) AS v FROM b WHERE user_tags IS NOT NULL GROUP BY user_tags) g ON b.user_tags = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT app_id) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT adid) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_carrier_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT carrier) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'carrier_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT carrier AS k, count(DISTINCT adid) AS v FROM b WHERE carrier IS NOT NULL GROUP BY carrier) g ON b.carrier = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_nnt_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT nnt) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'nnt_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT nnt AS k, count(DISTINCT adid) AS v FROM b WHERE nnt IS NOT NULL GROUP BY nnt) g ON b.nnt = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_devtype_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT devtype) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'devtype_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT devtype AS k, count(DISTINCT adid) AS v FROM b WHERE devtype IS NOT NULL GROUP BY devtype) g ON b.devtype = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_app_cate_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT app_cate_id) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_cate_id_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_cate_id AS k, count(DISTINCT adid) AS v FROM b WHERE app_cate_id IS NOT NULL GROUP BY app_cate_id) g ON b.app_cate_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'adid_inner_slot_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT adid AS k, count(DISTINCT inner_slot_id) AS v FROM b WHERE adid IS NOT NULL GROUP BY adid) g ON b.adid = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'inner_slot_id_adid_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT inner_slot_id AS k, count(DISTINCT adid) AS v FROM b WHERE inner_slot_id IS NOT NULL GROUP BY inner_slot_id) g ON b.inner_slot_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_model_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT model) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'model_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT model AS k, count(DISTINCT advert_name) AS v FROM b WHERE model IS NOT NULL GROUP BY model) g ON b.model = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_make_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT make) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'make_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT make AS k, count(DISTINCT advert_name) AS v FROM b WHERE make IS NOT NULL GROUP BY make) g ON b.make = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_os_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT os) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'os_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT os AS k, count(DISTINCT advert_name) AS v FROM b WHERE os IS NOT NULL GROUP BY os) g ON b.os = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_city_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT city) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'city_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT city AS k, count(DISTINCT advert_name) AS v FROM b WHERE city IS NOT NULL GROUP BY city) g ON b.city = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_province_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT province) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'province_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT province AS k, count(DISTINCT advert_name) AS v FROM b WHERE province IS NOT NULL GROUP BY province) g ON b.province = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_user_tags_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT user_tags) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'user_tags_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT user_tags AS k, count(DISTINCT advert_name) AS v FROM b WHERE user_tags IS NOT NULL GROUP BY user_tags) g ON b.user_tags = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT app_id) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT advert_name) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_carrier_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT carrier) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'carrier_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT carrier AS k, count(DISTINCT advert_name) AS v FROM b WHERE carrier IS NOT NULL GROUP BY carrier) g ON b.carrier = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_nnt_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT nnt) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'nnt_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT nnt AS k, count(DISTINCT advert_name) AS v FROM b WHERE nnt IS NOT NULL GROUP BY nnt) g ON b.nnt = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_devtype_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT devtype) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'devtype_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT devtype AS k, count(DISTINCT advert_name) AS v FROM b WHERE devtype IS NOT NULL GROUP BY devtype) g ON b.devtype = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_app_cate_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT app_cate_id) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_cate_id_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_cate_id AS k, count(DISTINCT advert_name) AS v FROM b WHERE app_cate_id IS NOT NULL GROUP BY app_cate_id) g ON b.app_cate_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'advert_name_inner_slot_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT advert_name AS k, count(DISTINCT inner_slot_id) AS v FROM b WHERE advert_name IS NOT NULL GROUP BY advert_name) g ON b.advert_name = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'inner_slot_id_advert_name_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT inner_slot_id AS k, count(DISTINCT advert_name) AS v FROM b WHERE inner_slot_id IS NOT NULL GROUP BY inner_slot_id) g ON b.inner_slot_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_model_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT model) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'model_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT model AS k, count(DISTINCT app_id) AS v FROM b WHERE model IS NOT NULL GROUP BY model) g ON b.model = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_make_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT make) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'make_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT make AS k, count(DISTINCT app_id) AS v FROM b WHERE make IS NOT NULL GROUP BY make) g ON b.make = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_os_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT os) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'os_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT os AS k, count(DISTINCT app_id) AS v FROM b WHERE os IS NOT NULL GROUP BY os) g ON b.os = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_city_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT city) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'city_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT city AS k, count(DISTINCT app_id) AS v FROM b WHERE city IS NOT NULL GROUP BY city) g ON b.city = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_province_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT province) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'province_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT province AS k, count(DISTINCT app_id) AS v FROM b WHERE province IS NOT NULL GROUP BY province) g ON b.province = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_user_tags_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT user_tags) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'user_tags_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT user_tags AS k, count(DISTINCT app_id) AS v FROM b WHERE user_tags IS NOT NULL GROUP BY user_tags) g ON b.user_tags = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_carrier_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT carrier) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'carrier_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT carrier AS k, count(DISTINCT app_id) AS v FROM b WHERE carrier IS NOT NULL GROUP BY carrier) g ON b.carrier = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_nnt_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT nnt) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'nnt_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT nnt AS k, count(DISTINCT app_id) AS v FROM b WHERE nnt IS NOT NULL GROUP BY nnt) g ON b.nnt = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_devtype_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT devtype) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'devtype_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT devtype AS k, count(DISTINCT app_id) AS v FROM b WHERE devtype IS NOT NULL GROUP BY devtype) g ON b.devtype = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_app_cate_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT app_cate_id) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_cate_id_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_cate_id AS k, count(DISTINCT app_id) AS v FROM b WHERE app_cate_id IS NOT NULL GROUP BY app_cate_id) g ON b.app_cate_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'app_id_inner_slot_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT app_id AS k, count(DISTINCT inner_slot_id) AS v FROM b WHERE app_id IS NOT NULL GROUP BY app_id) g ON b.app_id = g.k
UNION ALL
SELECT b.instance_id, b.is_train, 'inner_slot_id_app_id_nuq_num' AS feature, g.v AS value FROM b LEFT JOIN (SELECT inner_slot_id AS k, count(DISTINCT app_id) AS v FROM b WHERE inner_slot_id IS NOT NULL GROUP BY inner_slot_id) g ON b.inner_slot_id = g.k
