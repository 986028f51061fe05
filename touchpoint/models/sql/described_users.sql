-- The user table, given a table "touches" with at most one row per game and user.
SELECT
    account_id,
    logins.game_code,
    regist_date,
    coalesce(nullif(media_source, ''), 'unknown') AS media_source,
    coalesce(nullif(campaign, ''), 'unknown') AS campaign,
    coalesce(nullif(adset, ''), 'unknown') AS adset,
    coalesce(nullif(platform, ''), 'other') AS platform,
    coalesce(nullif(partner, ''), 'unknown') AS partner,
    last_login_date,
    (first_topup IS NOT NULL)::INT AS is_paid,
    nullif(first_topup, DATE '1970-01-01') AS first_purchase_date
FROM (
    SELECT account_id, game_code, min(login_date) AS regist_date, max(login_date) AS last_login_date
    FROM {{fact_login}}
    GROUP BY ALL
) logins
LEFT JOIN (
    SELECT account_id, game_code, min(topup_date) AS first_topup
    FROM {{fact_transaction}}
    GROUP BY ALL
) USING (account_id, game_code)
LEFT JOIN touches ON touches.user_id = account_id AND touches.game_code = logins.game_code
