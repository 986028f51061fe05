WITH logins AS (
    SELECT game_code, report_date AS login_day, platform, login_method, user_id, event_name
    FROM {{app_login_events}}
    UNION ALL
    SELECT game_code, drop_date, 'web', login_method, user_id, event_name
    FROM {{web_login_events}}
)
SELECT
    game_code,
    login_day,
    platform,
    if(login_method = '', 'unknown', lower(login_method)) AS login_method,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failures,
    avg(failed::INT) AS failure_rate,
    count(DISTINCT known_user) - count(DISTINCT known_user) FILTER (NOT failed) AS locked_out_users
FROM (
    SELECT
        *,
        suffix(event_name, '_fail') AS failed,
        if(user_id IN ('', 'null', 'unknown'), NULL, user_id) AS known_user
    FROM logins
)
GROUP BY ALL
