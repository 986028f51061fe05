WITH run AS (SELECT max(topup_date) AS day FROM topups),
early_topups AS (SELECT * FROM topups WHERE loaded_at < (SELECT day - 3 FROM run)),
stored AS (WITH topups AS (SELECT * FROM early_topups) SELECT * FROM {{fact_transaction}}),
fresh AS (SELECT * FROM {{fact_transaction}} WHERE topup_date >= (SELECT day - 7 FROM run))
SELECT *, true AS refreshed FROM fresh
UNION ALL
SELECT *, false
FROM stored
ANTI JOIN fresh USING (
    account_id, game_code, os_type, platform, package_id, topup_date, topup_desc, payment_type,
    payment_name
)
