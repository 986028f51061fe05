SELECT
    line.game_code,
    line.platform,
    line.report_date,
    event_table,
    count(*) AS lines,
    count(*) FILTER (user_id IN ('', 'null', 'unknown')) AS lines_without_user,
    count(DISTINCT user_id) FILTER (user_id NOT IN ('', 'null', 'unknown')) AS users
FROM {{routed_app_lines}}
GROUP BY ALL
