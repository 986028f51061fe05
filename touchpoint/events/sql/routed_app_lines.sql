-- Android and iOS lines with their event table and every column that one of the tables has.
SELECT
    CASE
        WHEN starts_with(event_name, 'af_lev_') THEN 'level'
        WHEN starts_with(event_name, 'af_vip_level_') THEN 'vip_level'
        WHEN event_name = 'af_tutorial_completed' THEN 'tutorial'
        WHEN event_name IN ('af_login', 'af_login_fail', 'af_web_login', 'af_h5_login_fail')
            THEN 'login'
        WHEN event_name IN (
            'af_start_iap', 'af_pay_fail', 'af_pay_success', 'af_pay_notyet_success',
            'af_h5_start_iap', 'af_h5_pay_success', 'af_h5_pay_notyet_success'
        ) THEN 'purchase'
        ELSE 'unrouted'
    END AS event_table,
    struct_pack(
        line_id,
        game_code,
        report_date,
        install_time,
        event_time,
        event_name := coalesce(event_name, ''),
        event_value := coalesce(event_value, ''),
        event_revenue := event_revenue,
        event_revenue_currency := coalesce(event_revenue_currency, ''),
        event_source := coalesce(event_source, ''),
        media_source := coalesce(media_source, ''),
        channel := coalesce(channel, ''),
        campaign := coalesce(campaign, ''),
        campaign_id := coalesce(campaign_id, ''),
        adset := coalesce(adset, ''),
        adset_id := coalesce(adset_id, ''),
        advertising_id := coalesce(advertising_id, ''),
        carrier := coalesce(carrier, ''),
        platform := platform,
        app_id := coalesce(app_id, ''),
        app_name := coalesce(app_name, ''),
        bundle_id := coalesce(bundle_id, ''),
        ip := coalesce(ip, ''),
        city := coalesce(city, ''),
        is_retargeting := CASE lower(is_retargeting) WHEN 'true' THEN true WHEN 'false' THEN false END
    ) AS line,
    fields.* EXCLUDE (line_id),
    coalesce(payload ->> '$.af_server_name', '') AS top_level_server_name,
    coalesce(payload ->> '$.af_package_id', '') AS package_id,
    coalesce(payload ->> '$.af_order_id', '') AS order_id
FROM {{opened_payloads}}
JOIN {{app_payload_fields}} fields USING (line_id)
WHERE platform IN ('android', 'ios')
