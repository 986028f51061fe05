SELECT
    game_code,
    'fact_login' AS model,
    login_date AS day,
    json_array(account_id, os_type, login_date)::VARCHAR AS key,
    to_json(r)::VARCHAR AS content
FROM {{fact_login}} r
UNION ALL
SELECT
    game_code,
    'fact_transaction',
    topup_date,
    json_array(
        account_id, os_type, platform, package_id, topup_date, topup_desc, payment_type, payment_name
    ),
    to_json(r)
FROM {{fact_transaction}} r
UNION ALL
SELECT game_code, 'fact_vip_level', topup_date, json_array(account_id, topup_date), to_json(r)
FROM {{fact_vip_level}} r
UNION ALL
SELECT
    game_code,
    'fact_install',
    install_date,
    json_array(install_date, media_source, campaign, adset, platform),
    to_json(r)
FROM {{fact_install}} r
UNION ALL
SELECT
    game_code,
    'cohort_marketing',
    cohort_date,
    json_array(cohort_date, media_source, campaign, adset),
    to_json(r)
FROM {{cohort_marketing}} r
UNION ALL
SELECT
    game_code,
    'partner_report_model',
    report_date,
    json_array(report_date, partner, media_source, campaign, platform),
    to_json(r)
FROM {{partner_report_model}} r
UNION ALL
SELECT
    game_code,
    'fact_device_app_web',
    install_time::DATE,
    json_array(account_id, device_id, web_id),
    to_json(r)
FROM {{fact_device_app_web}} r
UNION ALL
SELECT game_code, 'dim_user_app_web', regist_date, json_array(account_id), to_json(r)
FROM {{dim_user_app_web}} r
