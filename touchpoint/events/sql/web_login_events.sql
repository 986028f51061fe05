SELECT line.*, user_id, character_id, login_method
FROM {{routed_web_lines}}
WHERE event_table = 'login'
