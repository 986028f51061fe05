SELECT line.*, user_id, character_id, server_id, server_name, package_id
FROM {{routed_web_lines}}
WHERE event_table = 'purchase'
