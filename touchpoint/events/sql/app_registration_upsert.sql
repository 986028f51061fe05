WITH placed AS (SELECT * FROM {{app_state_history}} WHERE is_final)
SELECT
    game_code, user_id, line_id, report_date, character_id,
    coalesce(COLUMNS('^(event_revenue_currency|cost_model)$'), '') AS '\1',
    coalesce(COLUMNS('^(event_value|app_id)$'), '') AS '\1',
    cost_value,
    coalesce(cost_currency, '') AS cost_currency,
    attributed_touch_time, install_time, event_time,
    coalesce(COLUMNS('^(event_name|partner|media_source|campaign|adset|campaign_type)$'), '') AS '\1',
    coalesce(COLUMNS('^(region|country_code|state|city|ip|operator|carrier)$'), '') AS '\1',
    coalesce(COLUMNS('^(device_id|customer_user_id)$'), '') AS '\1',
    platform,
    coalesce(COLUMNS('^(device_type|os_version)$'), '') AS '\1',
    coalesce(COLUMNS('^(device_model|device_category)$'), '') AS '\1'
FROM (
    SELECT placed.* REPLACE (
        clean.carrier AS carrier,
        clean.state AS state,
        clean.country_code AS country_code,
        clean.region AS region
    )
    FROM placed
    JOIN {{cleaned_places}} clean USING (line_id)
)
