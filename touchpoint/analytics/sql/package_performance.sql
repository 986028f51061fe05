WITH purchases AS (
    SELECT
        *,
        topup_date = min(topup_date) OVER (PARTITION BY account_id, game_code) AS on_first_day,
        topup_date > min(topup_date) OVER (PARTITION BY account_id, game_code, package_id) AS again
    FROM {{fact_transaction}}
)
SELECT
    game_code,
    package_id,
    count(DISTINCT account_id) AS payers,
    count(DISTINCT account_id) FILTER (on_first_day) AS entry_payers,
    count(DISTINCT account_id) FILTER (again) AS repeat_payers,
    sum("transaction")::BIGINT AS transactions,
    sum(revenue)::BIGINT AS revenue,
    repeat_payers / payers AS repeat_rate,
    sum(revenue) / payers AS revenue_per_payer
FROM purchases
GROUP BY game_code, package_id
