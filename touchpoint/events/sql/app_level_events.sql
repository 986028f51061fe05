SELECT line.*, user_id, server_id, server_name, character_id, mobile_carrier
FROM {{routed_app_lines}}
WHERE event_table = 'level'
