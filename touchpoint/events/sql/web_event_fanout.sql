SELECT
    line.game_code,
    line.drop_date,
    event_table,
    count(*) AS lines,
    count(DISTINCT line.web_id) FILTER (line.web_id <> '') AS browsers
FROM {{routed_web_lines}}
GROUP BY ALL
