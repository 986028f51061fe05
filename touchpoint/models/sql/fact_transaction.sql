SELECT
    account_id::VARCHAR AS account_id,
    game_code,
    coalesce(os_type, 0) AS os_type,
    coalesce(lower(os_name), '') AS platform,
    coalesce(package_id, '') AS package_id,
    topup_date,
    coalesce(topup_desc, '') AS topup_desc,
    coalesce(payment_type, '') AS payment_type,
    coalesce(payment_name, '') AS payment_name,
    sum(coalesce(topup_amount, 0) * 500)::BIGINT AS revenue,
    count(*)::INT AS "transaction"
FROM {{ingest_topups}}
WHERE account_id IS NOT NULL AND game_code IN (SELECT game_code FROM games)
GROUP BY ALL
