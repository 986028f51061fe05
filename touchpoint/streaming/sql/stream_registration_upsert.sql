SELECT
    game_code, user_id, line_id, report_date, event_time, event_name, media_source,
    coalesce(campaign, '') AS campaign, coalesce(adset, '') AS adset, platform,
    coalesce(device_id, '') AS device_id
FROM {{app_state_history}}
WHERE is_final
