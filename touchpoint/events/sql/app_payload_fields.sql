SELECT
    line_id,
    coalesce(CASE platform
        WHEN 'ios' THEN payload ->> '$.user_id'
        WHEN 'android' THEN coalesce(payload ->> '$.af_fid', content ->> '$.user_id')
        ELSE payload ->> '$.af_fid'
    END, '') AS user_id,
    coalesce(CASE platform
        WHEN 'ios' THEN coalesce(payload ->> '$.server_id', payload ->> '$.af_server_id')
        WHEN 'android' THEN coalesce(payload ->> '$.af_server_id', content ->> '$.server_id')
        ELSE payload ->> '$.af_server_id'
    END, '') AS server_id,
    coalesce(CASE platform
        WHEN 'ios' THEN payload ->> '$.server_name'
        WHEN 'android' THEN extra ->> '$.server_name'
        ELSE payload ->> '$.af_server_name'
    END, '') AS server_name,
    coalesce(CASE platform
        WHEN 'ios' THEN coalesce(payload ->> '$.character_id', payload ->> '$.af_character_id')
        WHEN 'android' THEN coalesce(payload ->> '$.af_character_id', content ->> '$.character_id')
        ELSE payload ->> '$.af_character_id'
    END, '') AS character_id,
    coalesce(CASE platform
        WHEN 'ios' THEN payload ->> '$.mobile_carrier'
        WHEN 'android' THEN content ->> '$.mobile_carrier'
        ELSE payload ->> '$.af_mobile_carrier'
    END, '') AS mobile_carrier,
    coalesce(CASE platform
        WHEN 'ios' THEN ext ->> '$.login_method'
        ELSE payload ->> '$.af_login_method'
    END, '') AS login_method
FROM {{opened_payloads}}
