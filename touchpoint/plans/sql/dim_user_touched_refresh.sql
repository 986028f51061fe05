WITH touched AS (
    SELECT account_id::VARCHAR AS account_id, game_code
    FROM (SELECT * FROM account_logins UNION ALL BY NAME SELECT * FROM topups)
    WHERE loaded_at >= (SELECT max(login_date) - 3 FROM account_logins)
),
fresh AS (SELECT * FROM {{dim_user_app}} SEMI JOIN touched USING (account_id, game_code))
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM {{users_three_days_behind}} ANTI JOIN fresh USING (account_id, game_code)
