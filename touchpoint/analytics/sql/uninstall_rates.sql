WITH ended AS (
    SELECT
        devices.*,
        min(event_time) FILTER (contains(report, 'uninstall') AND event_time >= installed_at)
            AS uninstalled_at
    FROM {{first_installs}} devices
    JOIN app_installs USING (game_code, device_id)
    GROUP BY ALL
)
SELECT
    game_code,
    platform,
    media_source,
    count(*) AS devices,
    count(uninstalled_at) AS uninstalled,
    count(*) FILTER (uninstalled_at <= installed_at + INTERVAL 24 HOURS) AS within_1_day,
    count(*) FILTER (uninstalled_at <= installed_at + INTERVAL 168 HOURS) AS within_7_days,
    count(uninstalled_at) / count(*) AS uninstall_rate
FROM ended
GROUP BY ALL
