SELECT line.*, user_id, server_id, top_level_server_name AS server_name, mobile_carrier
FROM {{routed_app_lines}}
WHERE event_table = 'tutorial'
