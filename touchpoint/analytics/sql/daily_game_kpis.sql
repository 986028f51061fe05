WITH played AS (
    SELECT
        game_code,
        login_date AS activity_date,
        count(DISTINCT account_id) AS active_users,
        sum(number_login) AS logins,
        count(DISTINCT account_id) FILTER (login_date = first_day) AS new_users
    FROM (
        SELECT *, min(login_date) OVER (PARTITION BY account_id, game_code) AS first_day
        FROM {{fact_login}}
    )
    GROUP BY ALL
),
paid AS (
    SELECT
        game_code,
        topup_date AS activity_date,
        count(DISTINCT account_id) AS payers,
        count(DISTINCT account_id) FILTER (topup_date = first_day) AS new_payers,
        sum(revenue) AS revenue,
        sum("transaction") AS transactions
    FROM (
        SELECT *, min(topup_date) OVER (PARTITION BY account_id, game_code) AS first_day
        FROM {{fact_transaction}}
    )
    GROUP BY ALL
)
SELECT
    game_code,
    activity_date,
    coalesce(active_users, 0) AS active_users,
    coalesce(logins, 0)::BIGINT AS logins,
    coalesce(new_users, 0) AS new_users,
    coalesce(payers, 0) AS payers,
    coalesce(new_payers, 0) AS new_payers,
    coalesce(revenue, 0)::BIGINT AS revenue,
    coalesce(transactions, 0)::BIGINT AS transactions,
    coalesce(revenue, 0) / active_users AS arpu,
    revenue / payers AS arppu
FROM played
FULL JOIN paid USING (game_code, activity_date)
