SELECT
    game_code,
    date_trunc('week', report_date)::DATE AS week_start,
    CASE grouping(media_source, campaign) WHEN 0 THEN 'campaign' WHEN 1 THEN 'source' ELSE 'game' END
        AS level,
    media_source,
    campaign,
    sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks,
    sum(installs)::BIGINT AS installs,
    sum(total_cost) AS cost,
    sum(clicks) / nullif(sum(impressions), 0) AS ctr,
    sum(installs) / nullif(sum(clicks), 0) AS conversion_rate,
    sum(total_cost) / nullif(sum(installs), 0) AS ecpi
FROM {{partner_report_load}}
GROUP BY game_code, week_start, ROLLUP (media_source, campaign)
