WITH logins AS (SELECT DISTINCT account_id, game_code, login_date FROM {{fact_login}}),
ages AS (SELECT *, unnest([1, 3, 7, 14, 30]) AS day_n FROM {{dim_user_app_web}})
SELECT
    game_code,
    regist_date,
    media_source,
    day_n,
    count(*) AS cohort_users,
    count(logins.account_id) AS retained_users,
    retained_users / cohort_users AS retention_rate
FROM (SELECT *, regist_date + day_n AS login_date FROM ages)
LEFT JOIN logins USING (account_id, game_code, login_date)
WHERE regist_date + day_n <= (SELECT max(login_date) FROM logins)
GROUP BY game_code, regist_date, media_source, day_n
