WITH delays (source, delay) AS (
    SELECT 'app_events', report_date - event_time::DATE FROM app_events
    UNION ALL
    SELECT 'app_installs', report_date - event_time::DATE FROM app_installs
    UNION ALL
    SELECT 'account_logins', loaded_at::DATE - 1 - any_value(login_date)
    FROM account_logins
    GROUP BY log_id, loaded_at
    UNION ALL
    SELECT 'topups', loaded_at::DATE - 1 - any_value(topup_date)
    FROM topups
    GROUP BY trans_id, loaded_at
)
SELECT
    source,
    delay::INT AS delay_days,
    count(*) AS records,
    any_value(share) AS cumulative_share,
    delay > 7 AS beyond_lookback
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY delay) AS share
    FROM delays
    WHERE delay IS NOT NULL
)
GROUP BY ALL
