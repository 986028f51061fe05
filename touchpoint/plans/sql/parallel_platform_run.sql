WITH stored (table_name, game_code, platform, report_date) AS (
    SELECT 'app_level_events', game_code, platform, report_date FROM {{app_level_events}}
    UNION ALL
    SELECT 'app_vip_level_events', game_code, platform, report_date FROM {{app_vip_level_events}}
    UNION ALL
    SELECT 'app_tutorial_events', game_code, platform, report_date FROM {{app_tutorial_events}}
    UNION ALL
    SELECT 'app_login_events', game_code, platform, report_date FROM {{app_login_events}}
    UNION ALL
    SELECT 'app_purchase_events', game_code, platform, report_date FROM {{app_purchase_events}}
    UNION ALL
    SELECT 'app_install_first_touch', game_code, platform, report_date
    FROM {{app_install_first_touch}}
    UNION ALL
    SELECT 'partner_report_load', game_code, platform, report_date
    FROM {{partner_report_load}}
    WHERE platform IN ('android', 'ios')
    UNION ALL
    SELECT 'app_registration_upsert', game_code, platform, report_date
    FROM {{app_registration_upsert}}
)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL
