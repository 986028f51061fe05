SELECT
    game_code,
    unnest([
        'fact_login', 'fact_transaction', 'fact_vip_level', 'fact_install', 'cohort_marketing',
        'partner_report_model', 'fact_device_app_web', 'dim_user_app_web'
    ]) AS model
FROM games
