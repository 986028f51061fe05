WITH events AS (
    SELECT game_code, user_id, event_name[8:] AS rest FROM {{app_level_events}}
    UNION ALL
    SELECT game_code, user_id, event_name[11:] FROM {{web_level_events}}
),
seen AS (
    SELECT DISTINCT game_code, user_id, try_cast(rest AS INT) AS level
    FROM events
    WHERE user_id NOT IN ('', 'null', 'unknown') AND regexp_full_match(rest, '[0-9]{1,9}')
)
SELECT
    game_code,
    level,
    players_seen,
    count(*) FILTER (highest >= level) AS players_reached,
    count(*) FILTER (highest = level) AS players_stopped,
    players_stopped / players_reached AS stop_rate
FROM (SELECT game_code, level, count(*) AS players_seen FROM seen GROUP BY ALL)
JOIN (SELECT game_code, user_id, max(level) AS highest FROM seen GROUP BY ALL) USING (game_code)
GROUP BY game_code, level, players_seen
