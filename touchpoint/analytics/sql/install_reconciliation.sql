WITH seen AS (
    SELECT
        game_code, platform, event_time::DATE AS install_date, media_source,
        count(DISTINCT device_id) AS devices
    FROM {{best_install_lines}}
    WHERE event_time IS NOT NULL
    GROUP BY ALL
),
claimed AS (
    SELECT
        game_code, platform, report_date AS install_date,
        if(media_source = '', 'unknown', media_source) AS media_source,
        sum(installs)::BIGINT AS installs
    FROM {{partner_report_load}}
    GROUP BY ALL
)
SELECT
    game_code,
    platform,
    install_date,
    media_source,
    coalesce(devices, 0) AS raw_installs,
    coalesce(installs, 0) AS reported_installs,
    reported_installs - raw_installs AS difference,
    CASE sign(difference) WHEN 0 THEN 'equal' WHEN 1 THEN 'over_reported' ELSE 'under_reported' END
        AS status
FROM seen
FULL JOIN claimed USING (game_code, platform, install_date, media_source)
