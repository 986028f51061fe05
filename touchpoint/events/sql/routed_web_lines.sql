-- The lines of the web games with their event table and every column that one of the tables has.
SELECT
    CASE
        WHEN starts_with(event_name, 'af_h5_lev_') THEN 'level'
        WHEN starts_with(event_name, 'af_h5_vip_level_') THEN 'vip_level'
        WHEN starts_with(event_name, 'af_retention_') THEN 'retention'
        WHEN event_name IN ('af_login', 'af_login_fail', 'af_web_login', 'af_h5_login_fail')
            THEN 'login'
        WHEN event_name = 'af_h5_play_game' THEN 'play_game'
        WHEN event_name = 'af_h5_tutorial_completed' THEN 'tutorial'
        WHEN event_name IN ('purchase', 'web_start_iap_' || game_code, 'web_purchase_' || game_code)
            THEN 'purchase'
        ELSE 'unrouted'
    END AS event_table,
    struct_pack(
        game_code,
        line_id,
        drop_date,
        bundle_id,
        event_time := coalesce(event_time, ''),
        event_name := coalesce(event_name, ''),
        event_value := coalesce(event_value, ''),
        event_revenue := event_revenue,
        customer_user_id := coalesce(customer_user_id, ''),
        web_id := coalesce(web_id, ''),
        device_id := coalesce(device_id, ''),
        advertising_id := coalesce(advertising_id, ''),
        idfa := coalesce(idfa, ''),
        idfv := coalesce(idfv, ''),
        media_source := coalesce(media_source, ''),
        campaign := coalesce(campaign, ''),
        country_code := coalesce(country_code, ''),
        event_url := coalesce(event_url, '')
    ) AS line,
    event_time AS raw_event_time,
    try_cast(event_value AS JSON) AS payload,
    coalesce(payload ->> '$.af_fid', '') AS user_id,
    coalesce(payload ->> '$.af_mobile_carrier', '') AS mobile_carrier,
    coalesce(payload ->> '$.af_character_id', '') AS character_id,
    coalesce(payload ->> '$.af_server_id', '') AS server_id,
    coalesce(payload ->> '$.af_server_name', '') AS server_name,
    coalesce(payload ->> '$.af_login_method', '') AS login_method,
    coalesce(payload ->> '$.af_signup_method', '') AS sign_up_method,
    coalesce(payload ->> '$.af_package_id', '') AS package_id
FROM web_events
JOIN games ON is_web = 1 AND games.connector = web_events.connector AND web_bundle_id = bundle_id
