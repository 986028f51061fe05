WITH pulls AS (
    SELECT *
    FROM {{clean_partner_lines}}
    QUALIFY line_id = max(line_id) OVER (
        PARTITION BY game_code, platform, report_date, partner, media_source, campaign, pull_date
    )
),
compared AS (
    SELECT *, installs <> lag(installs) OVER line OR total_cost <> lag(total_cost) OVER line AS changed
    FROM pulls
    WINDOW line AS (
        PARTITION BY game_code, platform, report_date, partner, media_source, campaign
        ORDER BY pull_date
    )
)
SELECT
    game_code, platform, report_date, partner, media_source, campaign,
    count(*) AS pulls,
    count(*) FILTER (changed) AS changes,
    first(installs ORDER BY pull_date) AS first_installs,
    last(installs ORDER BY pull_date) AS last_installs,
    first(total_cost ORDER BY pull_date) AS first_cost,
    last(total_cost ORDER BY pull_date) AS last_cost
FROM compared
GROUP BY ALL
HAVING min(installs) <> max(installs) OR min(total_cost) <> max(total_cost)
