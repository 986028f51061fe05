SELECT
    line.line_id, event_table, line.game_code, line.platform, line.report_date, line.event_name,
    line.event_time, user_id, server_id
FROM {{routed_app_lines}}
WHERE event_table <> 'unrouted'
