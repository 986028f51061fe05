SELECT line.*
FROM {{routed_web_lines}}
WHERE event_table = 'retention'
