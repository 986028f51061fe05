SELECT
    line_id,
    game_code,
    report_date,
    platform,
    CASE
        WHEN coalesce(event_value, '') = '' THEN 'no_payload'
        WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
        WHEN user_id IN ('', 'null', 'unknown') THEN 'no_user'
        WHEN coalesce(event_name, '') = '' THEN 'no_event_name'
        WHEN event_time IS NULL THEN 'no_event_time'
        WHEN event_time < install_time THEN 'before_install'
        WHEN coalesce(device_id, '') = '' THEN 'no_device'
    END AS reason
FROM {{opened_payloads}}
JOIN {{app_payload_fields}} USING (line_id)
WHERE reason IS NOT NULL
