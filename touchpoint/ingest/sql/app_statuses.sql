-- For every game and platform that delivers anything: whether it is landed, and its app id.
SELECT
    game_code,
    platform,
    CASE platform WHEN 'android' THEN android_app_id WHEN 'ios' THEN ios_app_id END AS app_id,
    CASE
        WHEN is_web IS NULL THEN 'unknown_game'
        WHEN platform NOT IN ('android', 'ios') THEN 'bad_platform'
        WHEN app_id IS NULL THEN 'no_app_id'
        ELSE 'landed'
    END AS status
FROM (SELECT DISTINCT game_code, platform FROM deliveries)
LEFT JOIN games USING (game_code)
