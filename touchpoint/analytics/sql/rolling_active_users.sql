WITH logins AS {{fact_login}},
calendar AS (
    SELECT
        game_code,
        unnest(generate_series(min(login_date), max(login_date), INTERVAL 1 DAY))::DATE
            AS activity_date
    FROM logins
    GROUP BY game_code
)
SELECT
    game_code,
    activity_date,
    count(DISTINCT account_id) FILTER (activity_date = login_date) AS dau,
    count(DISTINCT account_id) FILTER (activity_date - login_date BETWEEN 0 AND 6) AS wau,
    count(DISTINCT account_id) FILTER (activity_date - login_date BETWEEN 0 AND 29) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM calendar
JOIN logins USING (game_code)
GROUP BY game_code, activity_date
