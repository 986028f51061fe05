SELECT
    game_code, platform, report_date, partner, media_source, campaign, pull_date,
    impressions, clicks, ctr, installs, conversion_rate, sessions, loyal_users,
    loyal_users_installs_rate, total_revenue, total_cost, roi, arpu, average_ecpi
FROM {{clean_partner_lines}}
QUALIFY row_number() OVER (
    PARTITION BY game_code, platform, report_date, partner, media_source, campaign
    ORDER BY pull_date DESC, line_id DESC
) = 1
