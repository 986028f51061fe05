SELECT
    installs.line_id AS install_line_id,
    events.line_id AS registration_line_id,
    game_code,
    device_id,
    installs.event_time AS install_time,
    events.event_time AS registration_time
FROM app_installs installs
JOIN app_events events USING (game_code, device_id)
WHERE installs.report IN ('installs_report', 'organic_installs_report')
    AND events.event_name = 'af_registration'
    AND device_id <> ''
    AND events.event_time BETWEEN installs.event_time AND installs.event_time + INTERVAL 24 HOURS
