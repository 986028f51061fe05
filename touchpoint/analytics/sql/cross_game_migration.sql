WITH joined AS (
    SELECT
        account_id,
        game_code,
        min(login_date) AS first_day,
        count(*) OVER (PARTITION BY game_code) AS game_accounts
    FROM {{fact_login}}
    GROUP BY account_id, game_code
)
SELECT
    here.game_code AS from_game,
    there.game_code AS to_game,
    count(*) AS shared_accounts,
    count(*) FILTER (here.first_day < there.first_day) AS moved_accounts,
    count(*) / any_value(here.game_accounts) AS overlap_share
FROM joined here
JOIN joined there ON here.account_id = there.account_id AND here.game_code <> there.game_code
GROUP BY ALL
