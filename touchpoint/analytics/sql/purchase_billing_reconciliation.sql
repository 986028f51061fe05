WITH tracked AS (
    SELECT game_code, order_id, event_revenue AS tracked_revenue
    FROM {{app_purchase_events}}
    WHERE event_name IN ('af_pay_success', 'af_h5_pay_success') AND order_id <> ''
    QUALIFY line_id = min(line_id) OVER (PARTITION BY game_code, order_id)
),
billed AS (
    SELECT game_code, trans_id::VARCHAR AS order_id, topup_amount * 500 AS billed_revenue
    FROM {{ingest_topups}}
    WHERE os_type IN (1, 2) AND game_code IS NOT NULL
)
SELECT
    game_code,
    order_id,
    tracked_revenue,
    billed_revenue,
    CASE
        WHEN billed.order_id IS NULL THEN 'not_billed'
        WHEN tracked.order_id IS NULL THEN 'not_tracked'
        WHEN tracked_revenue = billed_revenue THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM tracked
FULL JOIN billed USING (game_code, order_id)
