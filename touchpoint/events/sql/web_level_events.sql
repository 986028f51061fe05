SELECT line.*, user_id, mobile_carrier, character_id, server_id, server_name
FROM {{routed_web_lines}}
WHERE event_table = 'level'
