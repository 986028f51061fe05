WITH spend AS (
    SELECT
        game_code,
        if(media_source = '', 'unknown', media_source) AS media_source,
        if(campaign = '', 'unknown', campaign) AS campaign,
        sum(total_cost) AS cost,
        sum(installs) AS reported_installs
    FROM {{partner_report_model}}
    GROUP BY ALL
),
earned AS (
    SELECT
        game_code,
        media_source,
        campaign,
        count(DISTINCT account_id) AS users,
        count(DISTINCT account_id) FILTER (is_paid = 1) AS payers,
        sum(revenue) AS revenue
    FROM {{dim_user_app_web}}
    LEFT JOIN {{fact_transaction}} USING (account_id, game_code)
    GROUP BY ALL
)
SELECT *, cost / nullif(users, 0) AS cost_per_user, revenue / nullif(cost, 0) AS revenue_per_cost
FROM (
    SELECT
        game_code,
        media_source,
        campaign,
        coalesce(cost, 0) AS cost,
        coalesce(reported_installs, 0)::BIGINT AS reported_installs,
        coalesce(users, 0) AS users,
        coalesce(payers, 0) AS payers,
        coalesce(revenue, 0)::BIGINT AS revenue
    FROM spend
    FULL JOIN earned USING (game_code, media_source, campaign)
)
