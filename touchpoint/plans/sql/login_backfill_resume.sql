-- Every daily run is worked out in full, and the last one that writes a key wins.
WITH runs AS (
    SELECT unnest(generate_series(min(login_date), max(login_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM account_logins
),
seen AS (
    SELECT *
    FROM runs
    JOIN account_logins ON loaded_at < run_date + 2
    QUALIFY row_number() OVER (PARTITION BY run_date, log_id ORDER BY loaded_at DESC) = 1
),
written AS (
    SELECT
        account_id::VARCHAR AS account_id,
        game_code,
        coalesce(os_type, 0) AS os_type,
        CASE os_type WHEN 1 THEN 'android' WHEN 2 THEN 'ios' WHEN 3 THEN 'web' ELSE 'other' END
            AS platform,
        login_date,
        count(*)::INT AS number_login,
        run_date AS last_run_date
    FROM seen
    WHERE account_id IS NOT NULL
        AND game_code IN (SELECT game_code FROM games)
        AND login_date BETWEEN run_date - 7 AND run_date
    GROUP BY ALL
)
SELECT *
FROM written
QUALIFY last_run_date = max(last_run_date) OVER (PARTITION BY account_id, game_code, os_type, login_date)
