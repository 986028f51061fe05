SELECT game_code, device_id, platform, media_source, event_time AS installed_at
FROM {{best_install_lines}}
WHERE device_id <> ''
QUALIFY row_number() OVER (PARTITION BY game_code, device_id ORDER BY report_date, line_id) = 1
    AND event_time IS NOT NULL
