SELECT line.*, user_id, server_id, character_id, mobile_carrier, login_method
FROM {{routed_app_lines}}
WHERE event_table = 'login'
