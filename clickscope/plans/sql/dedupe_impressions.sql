-- The labelled log with one row per impression id.
SELECT DISTINCT instance_id, click, adid, advert_id, orderid, advert_industry_inner, advert_name, campaign_id, creative_id, creative_type, creative_tp_dnf, creative_is_jump, creative_is_download, creative_is_js, creative_is_voicead, creative_width, creative_height, creative_has_deeplink, app_cate_id, f_channel, app_id, inner_slot_id, app_paid, user_tags, city, carrier, time, province, nnt, devtype, os_name, osv, os, make, model FROM impressions
