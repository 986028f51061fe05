WITH payers AS (
    SELECT
        game_code,
        account_id,
        sum(revenue)::BIGINT AS revenue,
        sum("transaction")::BIGINT AS transactions,
        max(topup_date) AS last_topup_date
    FROM {{fact_transaction}}
    GROUP BY ALL
)
SELECT
    game_code,
    (row_number() OVER (PARTITION BY game_code ORDER BY revenue DESC, account_id))::INT
        AS spender_rank,
    account_id,
    revenue,
    transactions,
    revenue / sum(revenue) OVER (PARTITION BY game_code) AS revenue_share,
    last_topup_date,
    coalesce(media_source, 'unknown') AS media_source
FROM payers
LEFT JOIN {{dim_user_app_web}} USING (account_id, game_code)
WHERE revenue > 0
QUALIFY spender_rank <= 100
