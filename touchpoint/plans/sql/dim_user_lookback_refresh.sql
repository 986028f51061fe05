WITH fresh AS (
    SELECT *
    FROM {{dim_user_app}}
    WHERE regist_date >= (SELECT max(login_date) - 7 FROM account_logins)
)
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false FROM {{users_three_days_behind}} ANTI JOIN fresh USING (account_id, game_code)
