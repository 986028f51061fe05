WITH visits AS (
    SELECT bundle_id, web_id, try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') AS seen_at
    FROM web_events
    WHERE bundle_id <> '' AND web_id <> '' AND seen_at IS NOT NULL
),
gaps AS (
    SELECT
        *,
        seen_at > lag(seen_at) OVER (PARTITION BY bundle_id, web_id ORDER BY seen_at)
            + INTERVAL 30 MINUTES AS follows_pause
    FROM visits
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY bundle_id, web_id ORDER BY seen_at)
            AS session_no
    FROM gaps
)
SELECT bundle_id, web_id, min(seen_at) AS session_start, max(seen_at) AS session_end, count(*) AS events
FROM numbered
GROUP BY bundle_id, web_id, session_no
