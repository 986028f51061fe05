WITH gaps AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY game_code, device_id ORDER BY event_time)
            + INTERVAL 30 MINUTES AS follows_pause
    FROM app_events
    WHERE event_time IS NOT NULL AND device_id <> ''
),
numbered AS (
    SELECT
        *,
        1 + count(*) FILTER (follows_pause)
            OVER (PARTITION BY game_code, device_id ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT
    game_code,
    device_id,
    session_no::INT AS session_no,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS events,
    count(*) FILTER (event_name IN ('af_pay_success', 'af_h5_pay_success')) AS payments
FROM numbered
GROUP BY ALL
