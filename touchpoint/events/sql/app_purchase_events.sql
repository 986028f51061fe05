SELECT line.*, user_id, server_id, server_name, character_id, mobile_carrier, package_id, order_id
FROM {{routed_app_lines}}
WHERE event_table = 'purchase'
