WITH levels AS (SELECT * FROM {{fact_vip_level}} WHERE current_vip_level IS NOT NULL),
calendar AS (
    SELECT unnest(generate_series(min(topup_date), max(topup_date), INTERVAL 1 DAY))::DATE
        AS status_date
    FROM levels
),
standing AS (
    SELECT
        account_id,
        game_code,
        status_date,
        arg_max(current_vip_level, topup_date) AS vip_level,
        arg_max(current_vip_level, topup_date) FILTER (topup_date < status_date) AS level_before,
        arg_max(total_revenue, topup_date) AS revenue
    FROM calendar
    JOIN levels ON topup_date <= status_date
    GROUP BY account_id, game_code, status_date
)
SELECT
    game_code,
    status_date,
    vip_level,
    count(*) AS accounts,
    count(*) FILTER (level_before IS DISTINCT FROM vip_level) AS entered,
    sum(revenue)::BIGINT AS lifetime_revenue
FROM standing
GROUP BY ALL
