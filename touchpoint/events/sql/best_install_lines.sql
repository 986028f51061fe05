-- Each device's best install line per day, labelled but otherwise as it was reported.
SELECT *
FROM (
    SELECT * REPLACE (
        coalesce(device_id, '') AS device_id,
        if(report = 'installs_report', 'non-organic', 'organic') AS campaign_type,
        CASE
            WHEN report <> 'installs_report' THEN 'organic'
            WHEN media_source NOT IN ('', 'null') THEN media_source
            ELSE 'unknown'
        END AS media_source,
        if(report = 'installs_report', campaign, 'organic') AS campaign,
        if(report = 'installs_report', adset, 'organic') AS adset
    )
    FROM app_installs
    WHERE platform IN ('android', 'ios') AND report IN ('installs_report', 'organic_installs_report')
)
QUALIFY row_number() OVER (
    PARTITION BY game_code, platform, report_date, device_id
    ORDER BY media_source = 'unknown', event_time NULLS FIRST, line_id
) = 1
