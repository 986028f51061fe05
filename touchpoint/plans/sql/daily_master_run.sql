WITH stored (game_code, model, day) AS (
    SELECT game_code, 'fact_login', login_date FROM {{fact_login}}
    UNION ALL SELECT game_code, 'fact_transaction', topup_date FROM {{fact_transaction}}
    UNION ALL SELECT game_code, 'fact_vip_level', topup_date FROM {{fact_vip_level}}
    UNION ALL SELECT game_code, 'fact_install', install_date FROM {{fact_install}}
    UNION ALL SELECT game_code, 'cohort_marketing', cohort_date FROM {{cohort_marketing}}
    UNION ALL SELECT game_code, 'partner_report_model', report_date FROM {{partner_report_model}}
    UNION ALL SELECT game_code, 'fact_device_app_web', install_time::DATE FROM {{fact_device_app_web}}
    UNION ALL SELECT game_code, 'dim_user_app_web', regist_date FROM {{dim_user_app_web}}
)
SELECT game_code, model, count(stored.model) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM {{games_and_models}}
LEFT JOIN stored USING (game_code, model)
GROUP BY ALL
