WITH RECURSIVE nodes (line_id, path, depth, text) AS (
    SELECT line_id, NULL::VARCHAR, 0, event_value FROM app_events
    UNION ALL
    SELECT line_id, concat_ws('/', path, key), depth + 1, value
    FROM (
        SELECT
            line_id, path, depth,
            unnest(json_keys(parsed)) AS key,
            unnest(json_extract_string(parsed, '$.*')) AS value
        FROM (SELECT *, try_cast(text AS JSON) AS parsed FROM nodes)
        WHERE depth < 3 AND json_type(parsed) = 'OBJECT'
    )
)
SELECT
    game_code,
    platform,
    path,
    count(DISTINCT line_id) AS lines,
    count(DISTINCT line_id) FILTER (text <> '') AS filled_lines,
    min(report_date) AS first_date,
    max(report_date) AS last_date
FROM nodes
JOIN app_events USING (line_id)
WHERE depth = 3 OR (depth > 0 AND json_type(try_cast(text AS JSON)) IS DISTINCT FROM 'OBJECT')
GROUP BY ALL
