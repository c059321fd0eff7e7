-- Valid rows of both logs in one table flagged by origin; labelled repeats once.
SELECT instance_id, true AS is_train, click, adid, advert_id, orderid, advert_industry_inner, advert_name, campaign_id, creative_id, creative_type, creative_tp_dnf, creative_is_jump, creative_is_download, creative_is_js, creative_is_voicead, creative_width, creative_height, creative_has_deeplink, app_cate_id, f_channel, app_id, inner_slot_id, app_paid, user_tags, city, carrier, time, province, nnt, devtype, os_name, osv, os, make, model
FROM (SELECT DISTINCT * FROM impressions) WHERE instance_id IS NOT NULL AND adid IS NOT NULL AND advert_id IS NOT NULL AND orderid IS NOT NULL AND advert_industry_inner IS NOT NULL AND advert_name IS NOT NULL AND campaign_id IS NOT NULL AND creative_id IS NOT NULL AND creative_type IS NOT NULL AND creative_tp_dnf IS NOT NULL AND creative_is_jump IS NOT NULL AND creative_is_download IS NOT NULL AND creative_is_js IS NOT NULL AND creative_is_voicead IS NOT NULL AND creative_width IS NOT NULL AND creative_height IS NOT NULL AND creative_has_deeplink IS NOT NULL AND inner_slot_id IS NOT NULL AND app_paid IS NOT NULL AND city IS NOT NULL AND carrier IS NOT NULL AND time IS NOT NULL AND province IS NOT NULL AND nnt IS NOT NULL AND devtype IS NOT NULL AND os_name IS NOT NULL AND os IS NOT NULL AND time > 0 AND click IN (0, 1)
UNION ALL
SELECT instance_id, false AS is_train, NULL::INTEGER AS click, adid, advert_id, orderid, advert_industry_inner, advert_name, campaign_id, creative_id, creative_type, creative_tp_dnf, creative_is_jump, creative_is_download, creative_is_js, creative_is_voicead, creative_width, creative_height, creative_has_deeplink, app_cate_id, f_channel, app_id, inner_slot_id, app_paid, user_tags, city, carrier, time, province, nnt, devtype, os_name, osv, os, make, model
FROM impressions_test WHERE instance_id IS NOT NULL AND adid IS NOT NULL AND advert_id IS NOT NULL AND orderid IS NOT NULL AND advert_industry_inner IS NOT NULL AND advert_name IS NOT NULL AND campaign_id IS NOT NULL AND creative_id IS NOT NULL AND creative_type IS NOT NULL AND creative_tp_dnf IS NOT NULL AND creative_is_jump IS NOT NULL AND creative_is_download IS NOT NULL AND creative_is_js IS NOT NULL AND creative_is_voicead IS NOT NULL AND creative_width IS NOT NULL AND creative_height IS NOT NULL AND creative_has_deeplink IS NOT NULL AND inner_slot_id IS NOT NULL AND app_paid IS NOT NULL AND city IS NOT NULL AND carrier IS NOT NULL AND time IS NOT NULL AND province IS NOT NULL AND nnt IS NOT NULL AND devtype IS NOT NULL AND os_name IS NOT NULL AND os IS NOT NULL AND time > 0
