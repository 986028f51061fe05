SELECT
    account_id::VARCHAR AS account_id,
    game_code,
    coalesce(os_type, 0) AS os_type,
    CASE os_type WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'web' ELSE 'other' END
        AS platform,
    login_date,
    count(*)::INT AS number_login
FROM {{ingest_account_logins}}
WHERE account_id IS NOT NULL AND game_code IN (SELECT game_code FROM games)
GROUP BY ALL
