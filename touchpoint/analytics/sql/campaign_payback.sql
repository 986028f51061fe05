WITH rates AS (
    SELECT * FROM exchange_rates WHERE currency = 'VND' AND usd_per_unit > 0 AND isfinite(usd_per_unit)
),
flows (game_code, media_source, campaign, day, cost, revenue) AS (
    SELECT
        game_code,
        if(media_source = '', 'unknown', media_source),
        if(campaign = '', 'unknown', campaign),
        report_date,
        total_cost,
        0
    FROM {{partner_report_model}}
    UNION ALL
    SELECT game_code, media_source, campaign, topup_date, 0, revenue
    FROM {{dim_user_app_web}} JOIN {{fact_transaction}} USING (account_id, game_code)
),
days AS (
    SELECT *, (SELECT arg_max(usd_per_unit, rate_date) FROM rates WHERE rate_date <= day) AS rate
    FROM (
        SELECT game_code, media_source, campaign, day, sum(cost) AS cost, sum(revenue) AS revenue
        FROM flows
        GROUP BY ALL
    )
),
balances AS (
    SELECT
        *,
        sum(coalesce(revenue * rate, 0) - cost) OVER (whole ORDER BY day) AS balance,
        min(day) FILTER (cost > 0) OVER whole AS first_spend_date
    FROM days
    WINDOW whole AS (PARTITION BY game_code, media_source, campaign)
),
judged AS (
    SELECT
        *,
        max(day) FILTER (round(balance, 2) < 0)
            OVER (PARTITION BY game_code, media_source, campaign) AS last_negative
    FROM balances
)
SELECT
    game_code,
    media_source,
    campaign,
    first_spend_date,
    min(day) FILTER (day >= first_spend_date AND coalesce(day > last_negative, true))
        AS payback_date,
    (payback_date - first_spend_date)::INT AS payback_days,
    min(balance) FILTER (day >= first_spend_date) AS lowest_balance_usd,
    arg_max(balance, day) AS final_balance_usd,
    coalesce(sum(revenue) FILTER (rate IS NULL), 0)::BIGINT AS unconverted_revenue
FROM judged
WHERE first_spend_date IS NOT NULL
GROUP BY game_code, media_source, campaign, first_spend_date
