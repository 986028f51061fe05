SELECT
    game_code,
    platform,
    report_date,
    coalesce(partner, '') AS partner,
    if(media_source = 'Organic', 'organic', coalesce(media_source, '')) AS media_source,
    if(media_source = 'Organic', 'organic', coalesce(campaign, '')) AS campaign,
    pull_date,
    line_id,
    coalesce(try_cast(regexp_extract(
        COLUMNS('^(impressions|clicks|installs|sessions|loyal_users)$'), '^[+-]?[0-9]+$'
    ) AS INT), 0) AS '\1',
    coalesce(try_cast(regexp_extract(
        COLUMNS('^(ctr|.*_rate|total_.*|roi|arpu|average_ecpi)$'), '^[+-]?[0-9]*\.?[0-9]*$'
    ) AS DOUBLE), 0) AS '\1'
FROM partner_reports
WHERE report_date IS NOT NULL
