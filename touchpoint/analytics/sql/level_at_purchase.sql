WITH levels AS (
    SELECT game_code, user_id, event_time AS level_time, max(try_cast(event_name[8:] AS INT)) AS level
    FROM {{app_level_events}}
    WHERE regexp_full_match(event_name, 'af_lev_[0-9]{1,9}') AND event_time IS NOT NULL
    GROUP BY ALL
),
payments AS (
    SELECT line_id, game_code, user_id, event_time, package_id
    FROM {{app_purchase_events}}
    WHERE event_name IN ('af_pay_success', 'af_h5_pay_success')
        AND event_time IS NOT NULL
        AND user_id NOT IN ('', 'null', 'unknown')
)
SELECT payments.*, level, level_time
FROM payments
ASOF LEFT JOIN levels
    ON levels.game_code = payments.game_code AND levels.user_id = payments.user_id
    AND event_time >= level_time
