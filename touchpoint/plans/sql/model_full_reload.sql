WITH early_logins AS (
    SELECT * FROM account_logins WHERE loaded_at < (SELECT max(login_date) - 14 FROM account_logins)
),
stored AS (WITH account_logins AS (SELECT * FROM early_logins) SELECT * FROM {{fact_login}}),
largest AS (SELECT game_code FROM stored GROUP BY game_code ORDER BY count(*) DESC, game_code LIMIT 1)
SELECT *, true AS reloaded FROM {{fact_login}} SEMI JOIN largest USING (game_code)
UNION ALL
SELECT *, false FROM stored ANTI JOIN largest USING (game_code)
