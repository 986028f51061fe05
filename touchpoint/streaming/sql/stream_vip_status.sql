SELECT
    account_id, game_code, total_revenue, total_transaction, topup_date AS last_topup_date,
    current_vip_level
FROM {{fact_vip_level}}
QUALIFY topup_date = max(topup_date) OVER (PARTITION BY account_id, game_code)
