WITH devices AS (
    SELECT
        game_code,
        if(media_source NOT IN ('', 'null'), media_source, 'unknown') AS media_source,
        if(campaign NOT IN ('', 'null'), campaign, 'unknown') AS campaign,
        floor((epoch_us(event_time) - epoch_us(attributed_touch_time)) / 1000000) AS gap,
        ip
    FROM app_installs
    WHERE report = 'installs_report' AND device_id <> '' AND gap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_code, device_id ORDER BY event_time, line_id) = 1
)
SELECT
    game_code,
    media_source,
    campaign,
    count(*) AS installs,
    count(*) FILTER (gap < 0) AS negative_gaps,
    count(*) FILTER (gap BETWEEN 0 AND 9) AS under_10_seconds,
    count(*) FILTER (gap > 86400) AS over_24_hours,
    median(gap) AS median_seconds,
    max(on_ip) AS top_ip_installs
FROM (
    SELECT *, count(ip) OVER (PARTITION BY game_code, media_source, campaign, ip) AS on_ip
    FROM devices
)
GROUP BY ALL
