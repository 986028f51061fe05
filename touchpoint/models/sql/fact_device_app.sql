SELECT
    users.user_id AS account_id,
    game_code,
    device_id,
    '' AS web_id,
    CASE
        WHEN installs.advertising_id <> '' THEN 'android'
        WHEN idfa <> '' OR idfv <> '' THEN 'ios'
        ELSE 'other'
    END AS platform,
    coalesce(installs.advertising_id, '') AS advertising_id,
    coalesce(idfv, '') AS idfv,
    coalesce(idfa, '') AS idfa,
    installs.event_time AS install_time
FROM {{app_state_history}} users
JOIN {{best_install_lines}} installs USING (game_code, device_id)
WHERE is_final AND device_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY game_code, users.user_id ORDER BY installs.report_date DESC, installs.line_id DESC
) = 1
