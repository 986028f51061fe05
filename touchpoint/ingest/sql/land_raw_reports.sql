WITH deliveries AS (
    SELECT game_code, platform, report, report_date FROM app_events
    UNION ALL
    SELECT game_code, platform, report, report_date FROM app_installs
)
SELECT
    game_code,
    platform,
    report,
    report_date,
    CASE
        WHEN contains(report, 'in_app_events') THEN 'in_app_events'
        WHEN contains(report, 'uninstall') THEN 'uninstall'
        ELSE 'install'
    END AS evt_name,
    if(contains(report, 'organic'), 'organic', 'non-organic') AS traffic_type,
    status,
    app_id,
    count(*) AS lines
FROM deliveries
JOIN {{app_statuses}} USING (game_code, platform)
GROUP BY ALL
