SELECT
    game_code,
    order_id,
    CASE
        WHEN bool_or(suffix(event_name, 'pay_success')) THEN 'paid'
        WHEN bool_or(suffix(event_name, 'notyet_success')) THEN 'pending'
        WHEN bool_or(suffix(event_name, 'pay_fail')) THEN 'failed'
        ELSE 'abandoned'
    END AS outcome,
    min(event_time) FILTER (suffix(event_name, 'start_iap')) AS started_at,
    min(event_time) FILTER (suffix(event_name, 'pay_success')) AS paid_at,
    floor((epoch_us(paid_at) - epoch_us(started_at)) / 1000000)::BIGINT AS seconds_to_pay,
    bool_or(suffix(event_name, 'pay_fail')) AS had_failure,
    max(package_id) AS package_id
FROM {{app_purchase_events}}
WHERE order_id <> ''
GROUP BY game_code, order_id
