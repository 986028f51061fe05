WITH paid AS {{fact_transaction}},
ages AS (SELECT *, unnest([0, 3, 7, 14, 30]) AS day_n FROM {{dim_user_app_web}})
SELECT
    ages.game_code,
    regist_date,
    media_source,
    campaign,
    day_n,
    count(DISTINCT ages.account_id) AS cohort_users,
    count(DISTINCT paid.account_id) AS payers,
    coalesce(sum(revenue), 0)::BIGINT AS revenue,
    coalesce(sum(revenue), 0) / cohort_users AS revenue_per_user
FROM ages
LEFT JOIN paid
    ON paid.account_id = ages.account_id AND paid.game_code = ages.game_code
    AND topup_date BETWEEN regist_date AND regist_date + day_n
WHERE regist_date + day_n <= (SELECT max(topup_date) FROM paid)
GROUP BY ages.game_code, regist_date, media_source, campaign, day_n
