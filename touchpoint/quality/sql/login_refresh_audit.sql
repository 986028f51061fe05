SELECT
    game_code,
    count(*) FILTER (stored.number_login = due.number_login) AS current_rows,
    count(*) FILTER (stored.number_login <> due.number_login) AS outdated_rows,
    count(*) FILTER (stored.number_login IS NULL) AS missing_rows,
    count(*) FILTER (due.number_login IS NULL) AS surplus_rows
FROM {{login_backfill_resume}} stored
FULL JOIN {{fact_login}} due USING (account_id, game_code, os_type, login_date)
GROUP BY ALL
