WITH users AS (
    SELECT
        game_code,
        user_id,
        min(report_date) AS first_date,
        min(report_date) FILTER (media_source <> 'unknown') - first_date AS waited
    FROM {{registration_state_changes}}
    GROUP BY game_code, user_id
)
SELECT
    game_code,
    first_date,
    count(*) AS users,
    count(*) FILTER (waited = 0) AS known_at_once,
    count(*) FILTER (waited BETWEEN 1 AND 7) AS known_within_lookback,
    count(*) FILTER (waited > 7) AS known_too_late,
    count(*) FILTER (waited IS NULL) AS still_unknown,
    count(waited) / count(*) AS coverage
FROM users
GROUP BY ALL
