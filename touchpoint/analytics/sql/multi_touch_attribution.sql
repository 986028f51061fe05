SELECT
    game_code,
    media_source,
    count(DISTINCT line_id) FILTER (path[-1] = media_source) AS last_touch,
    count(DISTINCT line_id) FILTER (path[1] = media_source) AS first_touch,
    count(DISTINCT line_id) FILTER (path[-1] <> media_source) AS assists,
    sum(1 / len(path)) AS linear_credit
FROM (SELECT *, unnest(path) AS media_source FROM {{touch_paths}})
GROUP BY ALL
