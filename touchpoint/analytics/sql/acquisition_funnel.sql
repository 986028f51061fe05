WITH registered AS (
    SELECT
        devices.*,
        min(event_time) FILTER (event_name = 'af_registration' AND event_time >= installed_at)
            AS registered_at
    FROM {{first_installs}} devices
    LEFT JOIN app_events USING (game_code, device_id)
    GROUP BY ALL
),
taught AS (
    SELECT
        registered.*,
        min(event_time) FILTER (event_name = 'af_tutorial_completed' AND event_time >= registered_at)
            AS taught_at
    FROM registered
    LEFT JOIN app_events USING (game_code, device_id)
    GROUP BY ALL
),
levelled AS (
    SELECT
        taught.*,
        min(event_time) FILTER (starts_with(event_name, 'af_lev_') AND event_time >= taught_at)
            AS levelled_at,
        max(event_time) FILTER (event_name IN ('af_pay_success', 'af_h5_pay_success'))
            AS last_paid_at
    FROM taught
    LEFT JOIN app_events USING (game_code, device_id)
    GROUP BY ALL
)
SELECT
    game_code,
    media_source,
    count(*) AS installed,
    count(registered_at) AS registered,
    count(taught_at) AS tutorial_done,
    count(levelled_at) AS levelled,
    count(*) FILTER (last_paid_at >= levelled_at) AS paid
FROM levelled
GROUP BY ALL
