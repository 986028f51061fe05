SELECT *, try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS parsed_time
FROM {{web_registration_upsert}}
